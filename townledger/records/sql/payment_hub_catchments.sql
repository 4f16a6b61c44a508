WITH RECURSIVE flows AS (
    SELECT period, home[:5] AS home, bank[:5] AS bank, count(*) AS n FROM cleaned_benefits WHERE comparable GROUP BY ALL
), codes AS (
    SELECT period, cod_inss,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM flows WHERE period = c.period AND bank = cod_inss) AS paid_n,
           (SELECT first(bank ORDER BY n DESC, bank)
               FROM flows WHERE period = c.period AND home = cod_inss AND bank != home)
               AS candidate
    FROM (SELECT DISTINCT period, unnest([home, bank]) AS cod_inss FROM flows) c
), links AS (
    SELECT c.period, c.cod_inss, c.paid_n, larger.cod_inss AS next_code
    FROM codes c
    LEFT JOIN codes larger ON larger.period = c.period AND larger.cod_inss = c.candidate AND larger.paid_n > c.paid_n
), chains AS (
    SELECT *, cod_inss AS hub_code, 0 AS hops FROM links WHERE next_code IS NULL
    UNION ALL
    SELECT l.*, hub_code, hops + 1 FROM links l JOIN chains c ON c.period = l.period AND c.cod_inss = l.next_code
)
SELECT *, count(*) OVER (PARTITION BY period, hub_code) AS catchment_places FROM chains
