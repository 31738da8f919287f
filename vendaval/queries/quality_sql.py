"""DuckDB SQL equivalents of `queries.quality`."""

from vendaval.queries.sql_terms import (
    TOTAL_REVENUE,
    WITH_FEEDS,
    parse_amount,
    format_fixed_point,
    parse_number,
    strip_whitespace,
    tax_id_is_valid,
    union,
)


def _count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_duplicates(column: str) -> str:
    return f"count(*) - count(DISTINCT [{column}])"


def _count_orphans(column: str, parent_table: str, parent_column: str) -> str:
    return _count_where(
        f"({column} IN (SELECT {parent_column} FROM {parent_table})) IS NOT TRUE"
    )


def build_check_suite(
    businesses: str, sales: str, amount_expr: str, rating_expr: str
) -> str:
    """Build SQL for the 16 standard checks on two tables, given amount and rating expressions."""

    def build_completeness_checks(
        table: str, columns: str
    ) -> list[tuple[str, str, str, str]]:
        check_name = "Completude (sem nulos)"
        return [
            (table, check_name, column, _count_where(f"{column} IS NULL"))
            for column in columns.split()
        ]

    uniqueness_check = "Unicidade (sem duplicados)"
    invalid_tax_id = (
        f"{strip_whitespace('cnpj')} <> '' AND NOT {tax_id_is_valid('cnpj')}"
    )
    orphan_count = _count_orphans("business_id", businesses, "business_id")
    checks = [
        *build_completeness_checks(
            businesses, "business_id nome cnpj categoria cidade estado"
        ),
        (businesses, uniqueness_check, "business_id", _count_duplicates("business_id")),
        (businesses, "Formato (CNPJ válido)", "cnpj", _count_where(invalid_tax_id)),
        *build_completeness_checks(
            sales, "transaction_id business_id data_venda valor"
        ),
        (
            sales,
            uniqueness_check,
            "transaction_id",
            _count_duplicates("transaction_id"),
        ),
        (
            sales,
            "Consistência (sem negativos)",
            "valor_num",
            _count_where(f"{amount_expr} < 0"),
        ),
        (
            sales,
            "Faixa válida (1-5)",
            "avaliacao",
            _count_where(f"{rating_expr} NOT BETWEEN 1 AND 5"),
        ),
        (sales, "Integridade referencial", "business_id", orphan_count),
    ]
    counts_query = union(
        f"""SELECT {position} AS ordem, '{check_name}' AS check_name, '{column}' AS coluna,
            {violations} AS violacoes, count(*) AS registros FROM {table}"""
        for position, (table, check_name, column, violations) in enumerate(checks, 1)
    )
    within_null_threshold = "registros > 0 AND 20 * violacoes <= registros"
    pass_condition = (
        f"if(check_name LIKE 'Completude%', {within_null_threshold}, violacoes = 0)"
    )
    return f"SELECT *, if({pass_condition}, 'PASS', 'FAIL') AS status FROM ({counts_query})"


QUALITY_SUITE = build_check_suite(
    "raw_businesses",
    "raw_transactions",
    parse_amount("valor"),
    parse_number("avaliacao"),
)

_CLEANED_SUITE = build_check_suite("businesses", "accepted", "valor", "avaliacao")

QUALITY_REPORT = f"""{WITH_FEEDS}
SELECT *, (count_if(status = 'PASS') OVER side)::INT AS aprovados,
    (count_if(status = 'FAIL') OVER side)::INT AS reprovados
FROM (
    SELECT 'antes' AS lado, * FROM ({QUALITY_SUITE})
    UNION ALL
    SELECT 'depois', * FROM ({_CLEANED_SUITE}))
WINDOW side AS (PARTITION BY lado)
"""

QUALITY_BEFORE_AFTER = f"""
WITH worded AS (
    SELECT *, check_name LIKE 'Completude%' AS by_share, if(by_share, '≤ 5%', '0') AS limite,
        if(by_share, {format_fixed_point("violacoes / nullif(registros, 0) * 100", 2)} || '%',
            violacoes::VARCHAR) AS valor,
        CASE ordem
            WHEN 8 THEN 'CNPJs com dígito verificador incorreto'
            WHEN 14 THEN 'valores negativos em valor_num'
            WHEN 15 THEN 'valores fora de [1, 5]'
            WHEN 16 THEN 'transações sem negócio correspondente'
            ELSE if(by_share, violacoes || ' de ' || registros || ' registros', 'coluna ' || coluna)
        END AS detalhe
    FROM ({QUALITY_REPORT}))
SELECT ordem, check_name, coluna, limite,
    a.valor AS valor_antes, a.status AS status_antes, a.detalhe AS detalhe_antes,
    d.valor AS valor_depois, d.status AS status_depois, d.detalhe AS detalhe_depois
FROM worded AS a JOIN worded AS d USING (ordem, check_name, coluna, limite)
WHERE a.lado = 'antes' AND d.lado = 'depois'
"""

HEADLINE_STATS = f"""{WITH_FEEDS},
checks AS ({_CLEANED_SUITE})
SELECT count(*) AS total_vendas, {TOTAL_REVENUE}, count(DISTINCT business_id) AS negocios,
    (SELECT count_if(status = 'PASS')::INT FROM checks) AS checks_aprovados,
    (SELECT count(*)::INT FROM checks) AS checks_total
FROM accepted
"""

UPLOAD_COMPLETENESS = f"""
WITH filled AS (
    UNPIVOT (SELECT count(*) AS n, count(COLUMNS(* EXCLUDE (row_no))) FROM uploaded_sheet)
    ON COLUMNS(* EXCLUDE (n)) INTO NAME coluna VALUE present)
SELECT coluna, 'Completude (sem nulos)' AS check_name,
    if(n > 0 AND 20 * (n - present) <= n, 'PASS', 'FAIL') AS status,
    {format_fixed_point("(n - present) / nullif(n, 0) * 100", 2)} || '%' AS valor, '≤ 5%' AS limite,
    (n - present) || ' de ' || n || ' registros' AS detalhe
FROM filled
"""

_ORDER_LINE_COUNTS = union(
    f"""SELECT {position} AS ordem, '{rule}' AS regra, '{column}' AS coluna,
        {violations} AS violacoes, count(*) AS registros FROM lineitem"""
    for position, rule, column, violations in (
        (1, "unicidade", "l_orderkey", _count_duplicates("l_orderkey")),
        (2, "nao_negativo", "l_extendedprice", _count_where("l_extendedprice < 0")),
        (
            3,
            "faixa",
            "l_discount",
            _count_where("nullif(l_discount, 'nan') NOT BETWEEN 0 AND 0.08"),
        ),
        (
            4,
            "faixa",
            "l_quantity",
            _count_where("nullif(l_quantity, 'nan') NOT BETWEEN 1 AND 50"),
        ),
        (
            5,
            "referencia",
            "l_orderkey",
            _count_orphans("l_orderkey", "orders", "o_orderkey"),
        ),
    )
)
ORDER_LINE_CHECKS = f"""
SELECT *, if(violacoes = 0, 'PASS', 'FAIL') AS status FROM ({_ORDER_LINE_COUNTS})
"""

_UNIQUE_KEYS = [
    (table, "unicidade", column, _count_duplicates(column))
    for table, columns in (
        ("dim_category", "category_key categoria"),
        ("dim_time", "date_key"),
        ("dim_business", "business_key business_id"),
        ("fact_sales", "sale_key transaction_id"),
    )
    for column in columns.split()
]
_FOREIGN_KEYS = [
    (table, "referencia", column, _count_orphans(column, parent_table, parent_column))
    for table, column, parent_table, parent_column in (
        ("dim_business", "categoria_key", "wh_dim_category", "category_key"),
        ("fact_sales", "business_key", "wh_dim_business", "business_key"),
        ("fact_sales", "date_key", "wh_dim_time", "date_key"),
    )
]
STAR_CONSTRAINTS = union(
    f"""SELECT *, if(violacoes = 0, 'PASS', 'FAIL') AS status FROM (
        SELECT '{table}' AS tabela, '{rule}' AS regra, '{column}' AS coluna,
            {violations} AS violacoes, count(*) AS registros FROM wh_{table})"""
    for table, rule, column, violations in _UNIQUE_KEYS + _FOREIGN_KEYS
)

WAREHOUSE_AUDIT = union(
    f"SELECT '{check_name}' AS check_sql, count(*) AS quantidade FROM ({violations_query})"
    for check_name, violations_query in {
        "fato_sem_negocio": "FROM wh_fact_sales ANTI JOIN wh_dim_business USING (business_key)",
        "fato_sem_data": "FROM wh_fact_sales ANTI JOIN wh_dim_time USING (date_key)",
        "fato_valor_invalido": "FROM wh_fact_sales WHERE coalesce(valor, 0) <= 0",
        "fato_avaliacao_fora_faixa": "FROM wh_fact_sales WHERE avaliacao NOT BETWEEN 1 AND 5",
        "duplicados_transaction_id": (
            "FROM wh_fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id) > 1"
        ),
        "dimensao_sem_fato": "FROM wh_dim_business ANTI JOIN wh_fact_sales USING (business_key)",
    }.items()
)

BUSINESSES_WITHOUT_SALES = """
SELECT business_key, business_id, nome, categoria, cidade, estado, data_abertura
FROM wh_dim_business ANTI JOIN wh_fact_sales USING (business_key)
"""

DIMENSION_DRIFT = WITH_FEEDS + union(
    f"""SELECT business_key, business_id, '{column}' AS atributo,
        w.{column} AS valor_armazenado, b.{column} AS valor_atual
    FROM wh_dim_business AS w JOIN businesses AS b USING (business_id)
    WHERE w.{column} IS DISTINCT FROM b.{column}"""
    for column in ("nome", "cnpj", "categoria", "cidade", "estado", "endereco")
)

TABLE_TOTALS = union(
    f"SELECT '{table}' AS tabela, count(*) AS registros FROM {source}"
    for table, source in {
        "stg_businesses": "raw_businesses",
        "stg_transactions": "raw_transactions",
        "dim_category": "wh_dim_category",
        "dim_time": "wh_dim_time",
        "dim_business": "wh_dim_business",
        "fact_sales": "wh_fact_sales",
        "executions": "wh_executions",
    }.items()
)

LAYER_LINEAGE = f"""
SELECT CASE tabela[:3] WHEN 'stg' THEN 'bronze' WHEN 'dim' THEN 'silver' ELSE 'gold' END AS camada,
    tabela, registros
FROM ({TABLE_TOTALS}) WHERE tabela <> 'executions'
"""

REPAIRED_FACTS = """
WITH judged AS (
    SELECT f.*,
        coalesce(t.data, if(date_key BETWEEN 10000000 AND 99999999,
            try(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100)), NULL)) AS day,
        CASE WHEN sale_key > min(sale_key) OVER (PARTITION BY transaction_id) THEN 'duplicado'
            WHEN day IS NULL THEN 'data_invalida'
            WHEN valor IS NULL OR valor <= 0 THEN 'valor_invalido'
            WHEN business_key NOT IN (SELECT business_key FROM wh_dim_business) THEN 'orfao'
        END AS motivo
    FROM wh_fact_sales AS f LEFT JOIN wh_dim_time AS t USING (date_key))
SELECT * EXCLUDE (day, motivo) REPLACE (
        if(motivo IS NOT NULL OR avaliacao BETWEEN 1 AND 5, avaliacao, NULL) AS avaliacao),
    if(motivo IS NULL, day, NULL) AS data, motivo
FROM judged
"""
