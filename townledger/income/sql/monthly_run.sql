FROM national_composition WHERE period = '202512' AND period IN (SELECT period FROM ingest_gate WHERE passed)
