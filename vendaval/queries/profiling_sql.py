"""DuckDB SQL equivalents of the exact (non-approximate) queries in `queries.profiling`."""

from vendaval.queries.sql_terms import (
    parse_amount,
    parse_timestamp,
    parse_number,
    union,
)


def _column_kind_sql(row_filter: str) -> str:
    def exceeds_parse_threshold(parsed_column: str) -> str:
        return f"5 * count({parsed_column}) FILTER ({row_filter}) > 4 * count(cell) FILTER ({row_filter})"

    return f"""CASE
        WHEN count(cell) = 0 THEN 'vazia'
        WHEN count(DISTINCT cell) = 1 THEN 'constante'
        WHEN column_type LIKE 'TIMESTAMP%' OR count(cell) >= 3 AND {exceeds_parse_threshold("moment")} THEN 'data'
        WHEN {exceeds_parse_threshold("with_comma")} THEN 'numerica'
        ELSE 'categorica' END"""


def build_profile_ctes(source: str, *, amounts: bool = False) -> str:
    """Build the profiling CTEs for `source`, a query whose first column `row_no` orders its rows."""
    number_expr = parse_number("cell")
    decimal_comma_expr = parse_number("replace(cell, ',', '.')")
    if amounts:
        number_expr = decimal_comma_expr = parse_amount("cell")
    return f"""
WITH sheet AS MATERIALIZED ({source}),
layout AS (
    SELECT column_name AS coluna, column_type, (row_number() OVER ())::INT AS place
    FROM (DESCRIBE {source}) WHERE column_name <> 'row_no'),
cells AS MATERIALIZED (
    SELECT *, {number_expr} AS x, {decimal_comma_expr} AS with_comma,
        {parse_timestamp("cell", allow_t=True)} AS moment,
        count(cell) OVER (PARTITION BY coluna ORDER BY row_no) AS nth
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM sheet)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (row_no))))),
kinds AS (
    SELECT coluna, place, {_column_kind_sql("true")} AS tipo, {_column_kind_sql("nth <= 200")} AS tipo_amostra
    FROM layout LEFT JOIN cells USING (coluna) GROUP BY coluna, place, column_type),
typed AS (FROM cells JOIN kinds USING (coluna)),
numbers AS (SELECT row_no, coluna, place, x FROM typed WHERE tipo = 'numerica'),
overall AS (
    SELECT count(*) AS linhas, (SELECT count(*)::INT FROM layout) AS colunas,
        (SELECT count(*) - count(cell) FROM cells) AS nulos_total,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM sheet))
            AS duplicados
    FROM sheet),
figures AS (
    SELECT coluna, coalesce(avg(x), 0) AS media, coalesce(median(x), 0) AS mediana,
        coalesce(sum(x), 0) AS soma, coalesce(min(x), 0) AS min, coalesce(max(x), 0) AS max,
        coalesce(stddev_samp(x), 0) AS desvio, count(*) - count(x) AS nulos
    FROM numbers GROUP BY coluna),
top_values AS (
    SELECT coluna,
        (row_number() OVER (PARTITION BY coluna ORDER BY contagem DESC, valor))::INT AS posicao,
        valor, contagem, 100 * contagem / (SELECT linhas FROM overall) AS pct
    FROM (
        SELECT coluna, coalesce(cell, '(vazio)') AS valor, count(*) AS contagem
        FROM typed WHERE tipo = 'categorica' GROUP BY ALL)
    QUALIFY posicao <= 8),
series AS (
    SELECT coluna, (moment::VARCHAR)[:if(points > 90, 7, 19)] AS periodo,
        if(points > 90, 'mes', 'instante') AS grao, count(*) AS contagem
    FROM (
        SELECT coluna, moment, count(DISTINCT moment) OVER (PARTITION BY coluna) AS points
        FROM typed WHERE tipo = 'data' AND moment IS NOT NULL)
    GROUP BY ALL),
pairs AS (
    SELECT a.coluna AS coluna_a, b.coluna AS coluna_b, count(a.x + b.x) AS pares,
        nullif(corr(a.x, b.x), 'nan') AS r, coalesce(abs(r) >= 0.7, false) AS forte
    FROM numbers AS a JOIN numbers AS b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY a.coluna, b.coluna)
"""


def _items(section: str, from_clause: str) -> str:
    value_columns = "COLUMNS(* EXCLUDE (coluna))"
    wide_query = f"SELECT coluna, {value_columns}::DOUBLE {from_clause}"
    return f"SELECT '{section}', * FROM (UNPIVOT ({wide_query}) ON {value_columns})"


_UPLOAD = "SELECT * FROM uploaded_sheet"
_ORDER_LINES = "SELECT row_number() OVER () AS row_no, * FROM lineitem"
_WITH_UPLOAD = build_profile_ctes(_UPLOAD)

_REPORT = union(
    [
        "SELECT 'tipo' AS secao, coluna, tipo AS item, NULL::DOUBLE AS numero FROM kinds",
        _items("resumo", "FROM (SELECT '' AS coluna, * FROM overall)"),
        _items("numerica", "FROM figures"),
        "SELECT 'categoria', coluna, valor, contagem FROM top_values",
        "SELECT 'serie', coluna, periodo, contagem FROM series",
        "SELECT 'correlacao', coluna_a, coluna_b, r FROM pairs WHERE forte",
    ]
)

UPLOAD_PROFILE = _WITH_UPLOAD + _REPORT

ORDER_LINE_PROFILE = build_profile_ctes(_ORDER_LINES) + _REPORT

COLUMN_KINDS = (
    f"{_WITH_UPLOAD} SELECT coluna, place AS posicao, tipo, tipo_amostra FROM kinds"
)

UPLOAD_SUMMARY = f"{_WITH_UPLOAD} FROM overall"

NUMERIC_STATISTICS = f"{_WITH_UPLOAD} FROM figures"

AMOUNT_STATISTICS = f"{build_profile_ctes(_UPLOAD, amounts=True)} FROM figures"

TOP_VALUES = f"{_WITH_UPLOAD} FROM top_values"

TIME_SERIES = f"{_WITH_UPLOAD} FROM series"

CORRELATIONS = f"{_WITH_UPLOAD} FROM pairs"

HISTOGRAMS = f"""{_WITH_UPLOAD},
bins AS (
    SELECT *, unnest(generate_series(1, if(lo = hi, 1, 20)))::INT AS faixa
    FROM (SELECT coluna, min(x) AS lo, max(x) AS hi FROM numbers WHERE x IS NOT NULL GROUP BY ALL))
SELECT coluna, faixa, lo + (hi - lo) * (faixa - 1) / 20 AS inicio,
    lo + (hi - lo) * faixa / 20 AS fim,
    count(x) FILTER (lo = hi OR least(1 + floor(20 * (x - lo) / (hi - lo)), 20) = faixa) AS contagem
FROM bins JOIN numbers USING (coluna) GROUP BY coluna, faixa, lo, hi
"""

# Omits `mensagem`, which is display text rather than a metric.
FINDINGS = f"""{_WITH_UPLOAD},
found AS (
    SELECT 1 AS step, 'duplicados' AS tipo, duplicados AS contagem,
        100 * duplicados / linhas AS medida
    FROM overall WHERE duplicados > 0
    UNION ALL BY NAME
    SELECT 2 AS step, 'vazios' AS tipo, nulos_total AS contagem,
        100 * nulos_total / (linhas * colunas) AS medida
    FROM overall WHERE nulos_total > 0
    UNION ALL BY NAME
    SELECT 3 AS step, 'moda' AS tipo, coluna, valor, contagem, pct AS medida
    FROM top_values WHERE posicao = 1
    UNION ALL BY NAME
    SELECT 4 AS step, 'correlacao' AS tipo, coluna_a AS coluna, coluna_b,
        if(r > 0, 'positiva', 'negativa') AS valor, r AS medida
    FROM pairs WHERE forte)
SELECT (row_number() OVER (ORDER BY step, a.place, b.place))::INT AS ordem,
    tipo, f.coluna, coluna_b, valor, contagem, medida
FROM (FROM found UNION ALL BY NAME SELECT 'limpa' AS tipo WHERE NOT EXISTS (FROM found)) AS f
LEFT JOIN layout AS a ON a.coluna = f.coluna
LEFT JOIN layout AS b ON b.coluna = f.coluna_b
"""
