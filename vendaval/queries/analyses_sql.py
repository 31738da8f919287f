"""DuckDB reference queries for the exact (non-estimated) results of `queries.analyses`."""

from vendaval.queries.marts_sql import BUSINESS_RANKING, DATED_SALES, MONTHLY_REVENUE
from vendaval.queries.sql_terms import (
    AVG_RATING,
    TOTAL_REVENUE,
    SALES_COUNT,
    AVG_TICKET,
    format_fixed_point,
    total,
    union,
)

SALES_WIDE = """
SELECT f.*, nome, cnpj, categoria, cidade, estado, regiao, setor, t.* EXCLUDE (date_key)
FROM wh_fact_sales AS f
JOIN wh_dim_time AS t USING (date_key)
LEFT JOIN wh_dim_business USING (business_key)
LEFT JOIN wh_dim_category USING (categoria)
"""

_PERIOD = "data BETWEEN '2023-03-15' AND '2024-02-29'"
_CATEGORIES = "categoria IN ('MERCEARIA', 'LANCHONETE')"
_CITIES = "cidade IN ('Vila Zarumirá', 'Porto Quelemirá')"
_SELECTIONS = {
    "periodo": _PERIOD,
    "categorias": _CATEGORIES,
    "completa": f"{_PERIOD} AND {_CATEGORIES} AND {_CITIES}",
}
_SELECTED_SALES = union(
    f"SELECT '{name}' AS selecao, * FROM ({SALES_WIDE}) WHERE {condition}"
    for name, condition in _SELECTIONS.items()
)

FILTERED_OVERVIEW = f"""
SELECT selecao, ano, mes, {SALES_COUNT}, count(DISTINCT business_key) AS negocios,
    {total("valor")} AS receita, {AVG_TICKET}, {AVG_RATING}
FROM ({_SELECTED_SALES}) GROUP BY selecao, ano, mes
"""

_PLAIN_SECTIONS = " UNION ALL BY NAME ".join(
    f"SELECT selecao, '{name}' AS secao, {name}, {SALES_COUNT}, {TOTAL_REVENUE} FROM selected GROUP BY ALL"
    for name in ("dia_semana", "mes", "canal")
)

FILTERED_MARTS = f"""
WITH selected AS ({_SELECTED_SALES}),
known AS (FROM selected SEMI JOIN wh_dim_business USING (business_key))
SELECT * EXCLUDE (qtd_vendas, receita_total), qtd_vendas, receita_total
FROM (
    SELECT selecao, 'top10' AS secao, (row_number() OVER (
        PARTITION BY selecao ORDER BY receita_total DESC NULLS LAST, business_key))::INT AS posicao,
        * EXCLUDE (selecao)
    FROM (SELECT selecao, business_key, nome, {SALES_COUNT}, {TOTAL_REVENUE} FROM known GROUP BY ALL)
    QUALIFY posicao <= 10
    UNION ALL BY NAME
    SELECT selecao, 'cidade' AS secao, cidade, estado, regiao, {SALES_COUNT}, {TOTAL_REVENUE}
    FROM known GROUP BY ALL
    UNION ALL BY NAME {_PLAIN_SECTIONS})
"""

FILTER_TOTALS = f"""
SELECT grouping(categoria) = 1 AS todas_categorias, grouping(cidade) = 1 AS todas_cidades,
    grouping(ano) = 1 AS todos_anos, categoria, cidade, ano,
    {SALES_COUNT}, count(DISTINCT business_key) AS negocios, {TOTAL_REVENUE}, {AVG_RATING}
FROM ({SALES_WIDE}) GROUP BY CUBE (categoria, cidade, ano) HAVING count(*) > 0
"""

TOP_BUSINESSES = f"""
SELECT (row_number() OVER (ORDER BY receita_total DESC NULLS LAST, business_key))::INT AS posicao, *
FROM ({BUSINESS_RANKING}) QUALIFY posicao <= 10
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"coalesce({total(f'if(mes = {month}, valor, NULL)')}, 0) AS mes_{month}"
    for month in range(1, 13)
)
CATEGORY_MONTH_MATRIX = (
    f"SELECT categoria, {_MONTH_PIVOT_COLUMNS} FROM ({SALES_WIDE}) GROUP BY ALL"
)

REVENUE_RATING_PROFILE = f"""
SELECT business_key, nome, receita_total, avaliacao_media,
    median(receita_total) OVER () AS mediana_receita,
    median(avaliacao_media) OVER () AS mediana_avaliacao,
    receita_total > quantile_disc(receita_total, 0.5) OVER () AS receita_alta,
    avaliacao_media > quantile_disc(avaliacao_media, 0.5) OVER () AS avaliacao_alta
FROM ({BUSINESS_RANKING})
"""

REVENUE_PARETO = f"""
SELECT business_key, row_number() OVER leading_rows AS posicao, receita_total,
    (sum(exact) OVER leading_rows)::DOUBLE AS receita_acumulada,
    sum(exact) OVER leading_rows / sum(exact) OVER () AS participacao_acumulada,
    5 * (sum(exact) OVER leading_rows - exact) < 4 * sum(exact) OVER () AS top_80
FROM (SELECT *, receita_total::DECIMAL(30, 2) AS exact FROM ({BUSINESS_RANKING}))
WHERE receita_total > 0
WINDOW leading_rows AS (ORDER BY receita_total DESC, business_key)
"""

WEEKDAY_VS_WEEKEND = f"""
SELECT fim_semana, {SALES_COUNT}, {TOTAL_REVENUE}, {AVG_TICKET} FROM {DATED_SALES} GROUP BY ALL
"""

CHANNEL_EVOLUTION = f"""
SELECT *,
    receita / nullif(sum(receita::DECIMAL(30, 2)) OVER (PARTITION BY ano, mes), 0) AS participacao
FROM (SELECT ano, mes, canal, {SALES_COUNT}, {total("valor")} AS receita FROM {DATED_SALES} GROUP BY ALL)
"""

MONTH_OVER_MONTH = f"""
WITH months AS (SELECT *, make_date(ano, mes, 1) AS opening FROM ({MONTHLY_REVENUE}))
SELECT m.ano, m.mes, m.receita, p.receita AS receita_anterior,
    100 * (m.receita - p.receita) / nullif(p.receita, 0) AS variacao_pct
FROM months AS m LEFT JOIN months AS p ON p.opening + INTERVAL 1 MONTH = m.opening
"""


def _format_currency(value: str) -> str:
    return (
        f"coalesce('R$ ' || translate(format('{{:,.2f}}', {value}), ',.', '.,'), '—')"
    )


LOCALIZED_RANKING = f"""
SELECT business_key, nome, {_format_currency("receita_total")} AS receita_texto,
    {_format_currency("ticket_medio")} AS ticket_texto,
    replace(format('{{:,}}', qtd_vendas), ',', '.') AS vendas_texto,
    coalesce('R$ ' || replace(CASE
        WHEN receita_total >= 1e6 THEN {format_fixed_point("receita_total / 1e6", 1)} || ' mi'
        WHEN receita_total >= 1e3 THEN {format_fixed_point("receita_total / 1e3", 0)} || ' mil'
        ELSE {format_fixed_point("receita_total", 0)}
    END, '.', ','), '—') AS receita_curta
FROM ({BUSINESS_RANKING})
"""
