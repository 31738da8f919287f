"""DuckDB reference queries for `queries.cleaning`."""

from vendaval.queries.sql_terms import (
    BUSINESS_TEXT_COLUMNS,
    WITH_FEEDS,
    parse_amount,
    parse_timestamp,
    parse_number,
    state_to_region,
    extract_tax_id_digits,
    tax_id_is_valid,
)

CLEAN_BUSINESSES = f"{WITH_FEEDS} FROM businesses"

CLEAN_TRANSACTIONS = f"{WITH_FEEDS} FROM valid_sales"

DEDUP_TRANSACTIONS = f"""{WITH_FEEDS},
versions AS (SELECT * EXCLUDE (seq), count(*) AS copies FROM raw_transactions GROUP BY ALL),
ids AS (
    SELECT transaction_id, sum(copies)::BIGINT AS copias, count(*) > 1 AS divergente
    FROM versions GROUP BY ALL)
SELECT transaction_id, * EXCLUDE (transaction_id) FROM first_sales JOIN ids USING (transaction_id)
"""

NORMALIZED_BUSINESS_TEXT = f"""
SELECT *, {state_to_region("estado")} AS regiao FROM (SELECT seq, {BUSINESS_TEXT_COLUMNS} FROM raw_businesses)
"""

VALIDATED_TAX_IDS = f"""
SELECT *, if(valido, digitos, NULL) AS cnpj
FROM (
    SELECT seq, {extract_tax_id_digits("cnpj")} AS digitos, {tax_id_is_valid("cnpj")} AS valido
    FROM raw_businesses)
"""

SALE_DATES = (
    f"SELECT seq, {parse_timestamp('data_venda')} AS data_venda FROM raw_transactions"
)

SALE_AMOUNTS = f"SELECT seq, {parse_amount('valor')} AS valor FROM raw_transactions"

UNITS_AND_RATINGS = f"""
SELECT seq, quantidade, if(nota BETWEEN 1 AND 5, nota, NULL) AS avaliacao,
    coalesce(nota NOT BETWEEN 1 AND 5, false) AS fora_da_faixa
FROM (
    SELECT seq, {parse_number("quantidade")} AS quantidade, {parse_number("avaliacao")} AS nota
    FROM raw_transactions)
"""

_WITH_REJECTION_REASONS = f"""{WITH_FEEDS},
verdicts AS (
    SELECT r.*,
        CASE
            WHEN r.transaction_id IS NULL THEN 'sem_id'
            WHEN t.seq IS NULL THEN 'duplicado'
            WHEN t.data_venda IS NULL THEN 'data_invalida'
            WHEN coalesce(t.valor, 0) <= 0 THEN 'valor_invalido'
            WHEN b.seq IS NULL THEN 'orfao'
        END AS motivo,
        b.seq IS NOT NULL AS conhecido
    FROM raw_transactions AS r
    LEFT JOIN typed_sales AS t ON t.seq = r.seq
    LEFT JOIN first_businesses AS b ON b.business_id = r.business_id)
"""

REJECTED_SALES = f"""{_WITH_REJECTION_REASONS}
SELECT * EXCLUDE (conhecido) FROM verdicts WHERE motivo IS NOT NULL
"""

QUALITY_BY_BUSINESS = f"""{_WITH_REJECTION_REASONS}
SELECT business_id, conhecido, count(*) AS linhas,
    count(*) FILTER (motivo = 'sem_id') AS sem_id,
    count(*) FILTER (motivo = 'duplicado') AS duplicadas,
    count(*) FILTER (motivo = 'data_invalida') AS data_invalida,
    count(*) FILTER (motivo = 'valor_invalido') AS valor_invalido,
    count(*) FILTER (motivo = 'orfao') AS orfas,
    count(*) FILTER (motivo IS NULL) AS aceitas,
    count(motivo) / count(*) AS taxa_rejeicao
FROM verdicts GROUP BY ALL
"""

ORPHAN_SALES = """
SELECT business_id, count(*) AS qtd_vendas, min(seq) AS primeiro_seq,
    count(business_key) > 0 AS ja_carregado
FROM raw_transactions ANTI JOIN raw_businesses USING (business_id)
LEFT JOIN wh_dim_business USING (business_id)
GROUP BY business_id
"""
