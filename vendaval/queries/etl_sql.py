"""DuckDB reference queries for `queries.etl`."""

from vendaval.queries.marts_sql import (
    METRIC_AGGREGATES,
    MONTHLY_COLUMNS,
    RANKING_COLUMNS,
)
from vendaval.queries.sql_terms import (
    TOTAL_REVENUE,
    SALES_COUNT,
    AVG_TICKET,
    WITH_FEEDS,
    total,
    union,
)

FEED_MONTHLY_REVENUE = f"""{WITH_FEEDS}
SELECT {MONTHLY_COLUMNS} FROM keyed_sales JOIN new_dim_time USING (date_key) GROUP BY ALL
"""

FEED_SALES_BY_CATEGORY = f"""{WITH_FEEDS}
SELECT categoria, setor, {SALES_COUNT}, {TOTAL_REVENUE}, {AVG_TICKET}
FROM accepted JOIN new_dim_business USING (business_id) JOIN new_dim_category USING (categoria)
GROUP BY ALL
"""

FEED_BUSINESS_METRICS = f"""{WITH_FEEDS}
SELECT {METRIC_AGGREGATES} FROM keyed_sales JOIN new_dim_business USING (business_id) GROUP BY ALL
"""

RANKING_AFTER_EACH_RUN = f"""{WITH_FEEDS}
SELECT unnest([1, 2]) AS rodada, *
FROM (
    SELECT {RANKING_COLUMNS}
    FROM refreshed_fact JOIN merged_dim_business USING (business_key) GROUP BY ALL)
"""

STAR_BEFORE_AND_AFTER_RESUMING = WITH_FEEDS + union(
    f"""SELECT '{phase}' AS fase, '{table}' AS tabela, count(*) AS registros,
        max({key}) AS maior_chave, {revenue} AS receita FROM {source}"""
    for phase, fact in (("parado", "wh_fact_sales"), ("retomado", "refreshed_fact"))
    for table, source, key, revenue in (
        ("dim_category", "merged_dim_category", "category_key", "NULL"),
        ("dim_time", "merged_dim_time", "date_key", "NULL"),
        ("dim_business", "merged_dim_business", "business_key", "NULL"),
        ("fact_sales", fact, "sale_key", total("valor")),
    )
)

TOTALS_AFTER_LOADING = WITH_FEEDS + union(
    f"SELECT '{table}' AS tabela, count(*) + {new_log_entries} AS registros FROM {source}"
    for table, source, new_log_entries in (
        ("stg_businesses", "raw_businesses", 0),
        ("stg_transactions", "raw_transactions", 0),
        ("dim_category", "merged_dim_category", 0),
        ("dim_time", "merged_dim_time", 0),
        ("dim_business", "merged_dim_business", 0),
        ("fact_sales", "refreshed_fact", 0),
        ("executions", "wh_executions", 4),
    )
)

BUSINESSES_WITH_SALES_COUNT = """
SELECT b.*, count(sale_key) AS qtd_vendas
FROM wh_dim_business AS b LEFT JOIN wh_fact_sales USING (business_key) GROUP BY ALL
"""

FACTS_WITH_NAME_AND_DATE = """
SELECT f.*, nome, data
FROM wh_fact_sales AS f
LEFT JOIN wh_dim_business USING (business_key)
LEFT JOIN wh_dim_time USING (date_key)
"""

FACT_PARTITIONS = f"""
SELECT ano, mes, {SALES_COUNT}, {total("valor")} AS receita,
    min(sale_key) AS menor_sale_key, max(sale_key) AS maior_sale_key
FROM wh_fact_sales LEFT JOIN wh_dim_time USING (date_key) GROUP BY ALL
"""

# Excludes `data_ingestao`, which is the load timestamp.
STAGED_SALES = "FROM raw_transactions"
