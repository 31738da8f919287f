"""DuckDB SQL equivalents of `queries.modelling`. Facts omit the time-dependent `batch_id`."""

from vendaval.queries.sql_terms import SALES_COUNT, AVG_TICKET, WITH_FEEDS, total

DIM_CATEGORY = f"{WITH_FEEDS} FROM new_dim_category"

DIM_TIME = f"{WITH_FEEDS} FROM new_dim_time"

DIM_BUSINESS = f"{WITH_FEEDS} FROM new_dim_business"

FACT_SALES = f"""{WITH_FEEDS}
SELECT sale_key, transaction_id, business_key, s.* EXCLUDE (sale_key, transaction_id, business_id)
FROM keyed_sales AS s JOIN new_dim_business USING (business_id)
"""

MERGED_DIM_CATEGORY = f"{WITH_FEEDS} FROM merged_dim_category"

MERGED_DIM_TIME = f"{WITH_FEEDS} FROM merged_dim_time"

MERGED_DIM_BUSINESS = f"{WITH_FEEDS} FROM merged_dim_business"

REFRESHED_FACT = f"{WITH_FEEDS} FROM refreshed_fact"

UPSERTED_FACT = f"""{WITH_FEEDS}
SELECT * EXCLUDE (batch_id), 'mantida' AS acao
FROM wh_fact_sales ANTI JOIN offered_facts USING (transaction_id)
UNION ALL
SELECT o.* REPLACE (f.sale_key AS sale_key), 'atualizada'
FROM offered_facts AS o JOIN wh_fact_sales AS f USING (transaction_id)
UNION ALL
SELECT * REPLACE (
    (SELECT coalesce(max(sale_key), 0) FROM wh_fact_sales)
    + row_number() OVER (ORDER BY sale_key) AS sale_key), 'inserida'
FROM offered_facts ANTI JOIN wh_fact_sales USING (transaction_id)
"""

MONTHLY_REVENUE_WITH_NEW_SALES = f"""{WITH_FEEDS},
counted AS (
    SELECT ano, mes, valor, false AS added FROM wh_fact_sales JOIN wh_dim_time USING (date_key)
    UNION ALL
    SELECT year(data_venda)::INT, month(data_venda)::INT, valor, true
    FROM accepted ANTI JOIN wh_fact_sales USING (transaction_id))
SELECT ano, mes, {SALES_COUNT}, {total("valor")} AS receita, {AVG_TICKET}, bool_or(added) AS alterado
FROM counted GROUP BY ALL
"""
