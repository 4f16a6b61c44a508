WITH steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous_period
    FROM cleaned_instalments GROUP BY period QUALIFY previous_period IS NOT NULL
), families AS (
    SELECT s.period, previous_period, nis,
           coalesce(list([uf, siafi]) FILTER (i.period = s.period), []) AS now,
           coalesce(list([uf, siafi]) FILTER (i.period = previous_period), []) AS was
    FROM steps s JOIN cleaned_instalments i ON i.period IN (s.period, previous_period)
    WHERE month_due = i.period AND nis IS NOT NULL AND uf != '' AND siafi != ''
    GROUP BY ALL
)
SELECT period, here[1] AS uf, here[2] AS siafi, previous_period,
       count(*) FILTER (here IN now AND here IN was) AS stayed, count(*) FILTER (len(was) = 0) AS joined,
       count(*) FILTER (len(was) > 0 AND here NOT IN was) AS moved_in,
       count(*) FILTER (len(now) > 0 AND here NOT IN now) AS moved_out, count(*) FILTER (len(now) = 0) AS departed
FROM (SELECT *, unnest(list_distinct(now || was)) AS here FROM families)
GROUP BY ALL
