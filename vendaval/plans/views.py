"""SQL definitions of the mart and audit views over the warehouse tables.

Defining views as SQL strings lets them be persisted with the warehouse, and every query re-resolves
the tables. They return the same rows as the functions in `operators.marts` and `operators.audit`.
"""

from __future__ import annotations

from vendaval import schemas
from vendaval.functions.exact import rounded_mean, rounded_total
from vendaval.operators.audit import LAYERS
from vendaval.operators.marts import LATEST_RUNS, ROUNDED_RATING
from vendaval.operators.totals import AMOUNT_TOTALS, RATING_TOTALS

_REVENUE = f"{rounded_total('valor')} AS receita_total"
_TICKET = f"{rounded_mean('valor')} AS ticket_medio"
_RATING = f"{rounded_mean('avaliacao')} AS avaliacao_media"
_ALL_TOTALS = AMOUNT_TOTALS | RATING_TOTALS


def _totals_by_key_sql(key: str, aggregates: dict[str, str] = AMOUNT_TOTALS) -> str:
    """Build a subquery that pre-aggregates the fact table by `key` to avoid join skew."""
    agg_exprs = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    return f"(SELECT {key}, {agg_exprs} FROM fact_sales GROUP BY {key})"


def _sum_totals_sql(aggregates: dict[str, str]) -> str:
    return ", ".join(f"sum({name}) AS {name}" for name in aggregates)


def _build_mart_sql(
    keys: str, source: str, order_by: str, metrics: str = f"qtd_vendas, {_REVENUE}"
) -> str:
    grouped_sql = (
        f"SELECT {keys}, {_sum_totals_sql(AMOUNT_TOTALS)} FROM {source} GROUP BY {keys}"
    )
    return f"SELECT {keys}, {metrics} FROM ({grouped_sql}) ORDER BY {order_by}"


_DAILY_TOTALS = f"{_totals_by_key_sql('date_key')} JOIN dim_time USING (date_key)"
_BUSINESS_TOTALS = (
    f"{_totals_by_key_sql('business_key')} JOIN dim_business USING (business_key)"
)

MART_VIEWS = {
    "vw_kpis_gerais": f"""
        SELECT coalesce(qtd_vendas, 0) AS total_vendas, {_REVENUE}, {_TICKET},
            (SELECT count(DISTINCT business_key) FROM fact_sales) AS negocios_ativos,
            {_RATING}, primeira_venda, ultima_venda
        FROM (
            SELECT {_sum_totals_sql(_ALL_TOTALS)}, min(data) AS primeira_venda, max(data) AS ultima_venda
            FROM {_totals_by_key_sql("date_key", _ALL_TOTALS)} LEFT JOIN dim_time USING (date_key))""",
    "vw_receita_mensal": _build_mart_sql(
        "ano, mes, nome_mes",
        _DAILY_TOTALS,
        "ano, mes",
        f"{rounded_total('valor')} AS receita, qtd_vendas, {_TICKET}",
    ),
    "vw_ranking_negocios": f"""
        SELECT business_key, nome, categoria, cidade, estado, qtd_vendas,
            {_REVENUE}, {_TICKET}, {_RATING}
        FROM {_totals_by_key_sql("business_key", _ALL_TOTALS)} JOIN dim_business USING (business_key)""",
    "vw_vendas_por_categoria": _build_mart_sql(
        "categoria, setor",
        f"""(SELECT categoria_key, {", ".join(AMOUNT_TOTALS)} FROM {_BUSINESS_TOTALS})
        JOIN dim_category ON categoria_key = category_key""",
        "receita_total DESC, categoria",
        f"qtd_vendas, {_REVENUE}, {_TICKET}",
    ),
    "vw_vendas_por_cidade": _build_mart_sql(
        "cidade, estado, regiao",
        _BUSINESS_TOTALS,
        "receita_total DESC, cidade, estado, regiao",
    ),
    "vw_formas_pagamento": _build_mart_sql(
        "forma_pagamento",
        _totals_by_key_sql("forma_pagamento"),
        "receita_total DESC, forma_pagamento",
    ),
    "vw_canais": _build_mart_sql(
        "canal", _totals_by_key_sql("canal"), "receita_total DESC, canal"
    ),
    "vw_sazonalidade_dia": _build_mart_sql(
        "dia_semana, nome_dia_semana", _DAILY_TOTALS, "dia_semana"
    ),
    "vw_sazonalidade_mes": _build_mart_sql("mes, nome_mes", _DAILY_TOTALS, "mes"),
    "vw_avaliacoes": f"""
        SELECT {ROUNDED_RATING} AS avaliacao, count(*) AS qtd_vendas
        FROM fact_sales WHERE avaliacao IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    "vw_linhagem": " UNION ALL ".join(
        f"SELECT '{layer}' AS camada, '{name}' AS tabela, count(*) AS registros FROM {name}"
        for name, layer in LAYERS.items()
    ),
    "vw_ultimas_execucoes": f"""
        SELECT * EXCEPT (detalhes) FROM executions
        ORDER BY execution_id DESC LIMIT {LATEST_RUNS}""",
}

AUDIT_VIEWS = {
    "vw_qualidade_dados": """
        SELECT check_sql, coalesce(quantidade, 0) AS quantidade
        FROM (
            SELECT sum(if(b.business_key IS NULL, sales, 0)) AS fato_sem_negocio,
                sum(bad_amounts) AS fato_valor_invalido,
                sum(bad_ratings) AS fato_avaliacao_fora_faixa,
                count_if(sales IS NULL) AS dimensao_sem_fato
            FROM (
                SELECT business_key, count(*) AS sales,
                    count_if(valor IS NULL OR valor <= 0) AS bad_amounts,
                    count_if(avaliacao NOT BETWEEN 1 AND 5) AS bad_ratings
                FROM fact_sales GROUP BY business_key) AS f
            FULL JOIN dim_business AS b ON f.business_key = b.business_key)
        UNPIVOT INCLUDE NULLS (quantidade FOR check_sql IN (
            fato_sem_negocio, fato_valor_invalido, fato_avaliacao_fora_faixa, dimensao_sem_fato))
        UNION ALL
        SELECT 'fato_sem_data', coalesce(sum(sales), 0)
        FROM (SELECT date_key, count(*) AS sales FROM fact_sales GROUP BY date_key)
        ANTI JOIN dim_time USING (date_key)
        UNION ALL
        SELECT 'duplicados_transaction_id', count(*) - count(DISTINCT transaction_id)
        FROM fact_sales""",
    "vw_totais_tabelas": " UNION ALL ".join(
        f"SELECT '{name}' AS tabela, count(*) AS registros FROM {name}"
        for name in schemas.WAREHOUSE
    ),
}

VIEWS = MART_VIEWS | AUDIT_VIEWS
