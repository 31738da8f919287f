"""DuckDB SQL equivalents of the final tables produced by `queries.streams`."""

from vendaval.queries.quality_sql import QUALITY_SUITE
from vendaval.queries.sql_terms import SALES_COUNT, AVG_TICKET, WITH_FEEDS, total

DAILY_REVENUE = f"""{WITH_FEEDS}
SELECT data_venda::DATE AS data, regiao, {SALES_COUNT}, {total("valor")} AS receita, {AVG_TICKET}
FROM accepted JOIN new_dim_business USING (business_id) GROUP BY ALL
"""

SALES_CHECKS = f"FROM ({QUALITY_SUITE}) WHERE ordem >= 9"

MERGED_BUSINESSES = f"""{WITH_FEEDS}
SELECT business_key, business_id, nome, cnpj, categoria, cidade, estado, regiao, novo
FROM merged_dim_business
"""
