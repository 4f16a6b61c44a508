WITH scaled AS (
    SELECT *, list_position(['salario_privado', 'salario_publico', 'previdencia', 'bolsa_familia'], linha) AS seq,
           least((length(abs(massa)::VARCHAR) - 1) // 3, 3) AS magnitude
    FROM publish_place_documents
), texts AS (
    SELECT *, list_transform(
        [
            format('{:,}', n), format('R$ {:,}', medio),
            if(magnitude = 0, format('R$ {:,}', massa),
               format('R$ {:,.1f} {}', round_even(massa / (1000 ** magnitude / 10), 0) / 10,
                   ['mil', 'mi', 'bi'][magnitude])),
            format('{:,.1f}%', round_even(round(part * 10000) / 10, 0)::BIGINT / 10)
        ],
        lambda s: if(suppressed, '—', translate(s, ',.', '.,'))
    ) AS shown
    FROM scaled
)
SELECT period, cod_ibge, seq, linha,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro',
        'novembro', 'dezembro'][period[5:]::INT] || ' de ' || period[:4] AS month_text,
       if(suppressed, '', ['vínculos', 'vínculos', 'benefícios', 'famílias'][seq]) AS unit_text,
       shown[1] AS count_text, shown[2] AS mean_text, shown[3] AS amount_text, shown[4] AS share_text
FROM texts
