"""DuckDB reference queries for `queries.marts`."""

from vendaval.queries.quality_sql import LAYER_LINEAGE, TABLE_TOTALS, WAREHOUSE_AUDIT
from vendaval.queries.sql_terms import (
    AVG_RATING,
    TOTAL_REVENUE,
    SALES_COUNT,
    AVG_TICKET,
    WITH_FEEDS,
    total,
    union,
)

DATED_SALES = "wh_fact_sales JOIN wh_dim_time USING (date_key)"
BUSINESS_SALES = "wh_fact_sales JOIN wh_dim_business USING (business_key)"

KPIS = f"""
FROM wh_fact_sales LEFT JOIN wh_dim_time USING (date_key)
SELECT count(*) AS total_vendas, {TOTAL_REVENUE}, {AVG_TICKET},
    count(DISTINCT business_key) AS negocios_ativos, {AVG_RATING},
    min(data) AS primeira_venda, max(data) AS ultima_venda
"""

MONTHLY_COLUMNS = (
    f"ano, mes, nome_mes, {total('valor')} AS receita, {SALES_COUNT}, {AVG_TICKET}"
)
MONTHLY_REVENUE = f"FROM {DATED_SALES} SELECT {MONTHLY_COLUMNS} GROUP BY ALL"

RANKING_COLUMNS = f"""business_key, nome, categoria, cidade, estado,
    {SALES_COUNT}, {TOTAL_REVENUE}, {AVG_TICKET}, {AVG_RATING}"""
BUSINESS_RANKING = f"FROM {BUSINESS_SALES} SELECT {RANKING_COLUMNS} GROUP BY ALL"

SALES_BY_CATEGORY = f"""
FROM {BUSINESS_SALES} JOIN wh_dim_category AS c ON category_key = categoria_key
SELECT c.categoria, setor, {SALES_COUNT}, {TOTAL_REVENUE}, {AVG_TICKET} GROUP BY ALL
"""

_SALES_AND_REVENUE = f"{SALES_COUNT}, {TOTAL_REVENUE} GROUP BY ALL"

SALES_BY_CITY = (
    f"FROM {BUSINESS_SALES} SELECT cidade, estado, regiao, {_SALES_AND_REVENUE}"
)

SALES_BY_PAYMENT = f"FROM wh_fact_sales SELECT forma_pagamento, {_SALES_AND_REVENUE}"

SALES_BY_CHANNEL = f"FROM wh_fact_sales SELECT canal, {_SALES_AND_REVENUE}"

WEEKDAY_SEASONALITY = (
    f"FROM {DATED_SALES} SELECT dia_semana, nome_dia_semana, {_SALES_AND_REVENUE}"
)

MONTH_SEASONALITY = f"FROM {DATED_SALES} SELECT mes, nome_mes, {_SALES_AND_REVENUE}"

RATING_DISTRIBUTION = f"""
FROM (SELECT round(avaliacao) + 0 AS avaliacao FROM wh_fact_sales)
SELECT avaliacao, {SALES_COUNT} WHERE avaliacao IS NOT NULL GROUP BY ALL
"""

LATEST_RUNS = (
    "FROM wh_executions SELECT * EXCLUDE (detalhes) ORDER BY execution_id DESC LIMIT 50"
)

METRIC_AGGREGATES = """business_key, coalesce(sum(valor), 0) AS receita_total,
    count(valor) AS qtd_vendas, avg(valor) AS ticket_medio, avg(avaliacao) AS avaliacao_media,
    max(date_key) AS ultima_venda, nome, categoria, cidade, estado, regiao"""
BUSINESS_METRICS = f"""
FROM wh_fact_sales LEFT JOIN wh_dim_business USING (business_key)
SELECT {METRIC_AGGREGATES} GROUP BY ALL
"""

_VIEW_TOTALS = union(
    f"""SELECT '{view}' AS visao, count(*) AS linhas, sum({sales})::BIGINT AS vendas,
        {total(revenue)} AS receita FROM ({query})"""
    for view, query, sales, revenue in (
        ("vw_kpis_gerais", KPIS, "total_vendas", "receita_total"),
        ("vw_receita_mensal", MONTHLY_REVENUE, "qtd_vendas", "receita"),
        ("vw_ranking_negocios", BUSINESS_RANKING, "qtd_vendas", "receita_total"),
        ("vw_vendas_por_categoria", SALES_BY_CATEGORY, "qtd_vendas", "receita_total"),
        ("vw_vendas_por_cidade", SALES_BY_CITY, "qtd_vendas", "receita_total"),
        ("vw_formas_pagamento", SALES_BY_PAYMENT, "qtd_vendas", "receita_total"),
        ("vw_canais", SALES_BY_CHANNEL, "qtd_vendas", "receita_total"),
        ("vw_sazonalidade_dia", WEEKDAY_SEASONALITY, "qtd_vendas", "receita_total"),
        ("vw_sazonalidade_mes", MONTH_SEASONALITY, "qtd_vendas", "receita_total"),
        ("vw_avaliacoes", RATING_DISTRIBUTION, "qtd_vendas", "NULL"),
        ("vw_linhagem", LAYER_LINEAGE, "NULL", "NULL"),
        ("vw_ultimas_execucoes", LATEST_RUNS, "NULL", "NULL"),
        ("vw_qualidade_dados", WAREHOUSE_AUDIT, "NULL", "NULL"),
        ("vw_totais_tabelas", TABLE_TOTALS, "NULL", "NULL"),
    )
)

PUBLISHED_VIEW_SIZES = f"SELECT * EXCLUDE (receita) FROM ({_VIEW_TOTALS})"

_REFRESHED_TOTALS = _VIEW_TOTALS.replace("wh_dim_", "merged_dim_").replace(
    "wh_fact_sales", "refreshed_fact"
)

VIEW_TOTALS_BEFORE_AND_AFTER_REFRESH = f"""{WITH_FEEDS}
SELECT 'antes' AS fase, * FROM ({_VIEW_TOTALS})
UNION ALL
SELECT 'depois', * FROM ({_REFRESHED_TOTALS})
"""
