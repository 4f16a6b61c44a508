SELECT period, count(*) AS n_benefits, count(*) FILTER (comparable) AS n_comparable,
       count(*) FILTER (comparable AND home[:5] != bank[:5]) AS n_differ,
       count(*) FILTER (comparable AND home[:5] != bank[:5] AND home[7:8] != bank[7:8]) AS n_other_state,
       100 * n_differ / n_benefits AS differ_pct
FROM cleaned_benefits GROUP BY period
