SELECT period,
       CASE WHEN NOT passed THEN 'stopped' WHEN v.status = 'ok' THEN 'published'
           ELSE 'published_with_warning' END AS status,
       if(passed, n_places, NULL) AS n_places, if(passed, massa_total, NULL) AS massa_total
FROM ingest_gate JOIN validation_report v USING (period)
