"""Registry of the built-in queries exposed by the CLI.

Each takes a session and the raw table directory, and returns a DataFrame. Queries that write output, or that can
read from a published panel, also take a ``warehouse``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from townledger.geometry import boundaries, maps, mesh
from townledger.income import (
    findings,
    integrity,
    monthly,
    panel,
    publication,
    rankings,
    refresh,
    static_site,
    website,
)
from townledger.records import (
    link_review,
    pay_model,
    payroll,
    pensions,
    places,
    profiling,
    reconciliation,
    welfare,
)
from townledger.sources import feeds, ingest, landing

_QUERY_FUNCTIONS = (
    landing.bronze_land_files,
    feeds.read_benefit_archives,
    feeds.read_instalment_archives,
    feeds.resolve_job_headers,
    feeds.read_job_shards,
    feeds.read_population_dbf,
    feeds.read_registry_extracts,
    ingest.incremental_ingest,
    ingest.income_from_landed_files,
    ingest.republication_changes,
    places.place_dimension,
    places.population_by_place,
    places.household_profile,
    payroll.filter_active_jobs,
    payroll.classify_employers,
    payroll.payroll_by_sector,
    payroll.hybrid_payroll,
    payroll.exclusion_funnel,
    payroll.payroll_completeness,
    payroll.public_payroll_shortfall,
    payroll.wage_mean_sensitivity,
    payroll.approx_wage_quantiles,
    pay_model.impute_december_pay,
    pay_model.estimated_public_payroll,
    pensions.split_place_labels,
    pensions.benefit_crosswalk,
    pensions.benefits_by_type,
    pensions.rerun_period_with_aliases,
    pensions.location_mismatch,
    pensions.payment_place_bias,
    pensions.payment_hub_catchments,
    welfare.link_by_similarity,
    welfare.welfare_crosswalk,
    welfare.welfare_two_bases,
    welfare.welfare_headcount_check,
    welfare.arrears_profile,
    welfare.recipient_turnover,
    welfare.multiple_instalment_families,
    welfare.approx_welfare_families,
    link_review.build_match_keys,
    link_review.link_residuals,
    link_review.crosswalk_audit,
    link_review.weakest_fuzzy_links,
    link_review.alias_suggestions,
    link_review.link_one_to_one,
    link_review.crosswalk_upsert,
    link_review.link_plausibility,
    link_review.link_outliers,
    reconciliation.ingest_gate,
    reconciliation.unallocated_ledger,
    reconciliation.reconcile_control_total,
    reconciliation.reconcile_by_category,
    profiling.raw_feed_profile,
    profiling.clean_locale_amounts,
    profiling.frequent_amounts,
    profiling.modal_values,
    panel.assemble_panel,
    panel.line_indicators,
    panel.national_composition,
    panel.composition_rollup,
    monthly.silver_run_selected_sources,
    monthly.gold_income_panel,
    monthly.validation_report,
    monthly.monthly_run,
    monthly.backfill_periods_with_restart,
    publication.publication_tie_out,
    publication.publish_period_releases,
    publication.revision_changes,
    integrity.release_audit,
    static_site.export_static_site,
    refresh.refresh_site_from_deliveries,
    findings.dominant_line,
    findings.rank_lines_in_place,
    findings.composition_features,
    findings.transfers_exceed_wages,
    findings.local_payroll_leads,
    findings.dominance_distribution,
    findings.method_sensitivity,
    findings.period_comparison,
    findings.composition_clusters,
    website.publish_place_index,
    publication.publish_place_documents,
    website.place_statements,
    publication.site_headlines,
    rankings.national_percentile,
    rankings.share_distribution,
    rankings.exposure_by_size_band,
    rankings.peer_comparison,
    rankings.exposure_ranking,
    rankings.answers_from_published_site,
    rankings.search_places,
    boundaries.boundary_vertices,
    boundaries.representative_points,
    boundaries.repair_ring_winding,
    boundaries.read_boundary_geojson,
    mesh.simplify_boundary_arcs,
    mesh.build_boundary_mesh,
    mesh.mesh_fidelity,
    maps.projected_extents,
    maps.dominant_line_map,
    maps.state_map_layer,
    maps.dominant_line_regions,
)

QUERIES = {query.__name__: query for query in _QUERY_FUNCTIONS}
