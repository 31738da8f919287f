"""Schemas for the feeds, the deliveries and the warehouse tables.

Table and column names are Portuguese, because dashboards and exports depend on them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of the two feeds. They are ingested as strings and are not cast until cleaning.
FEED_FIELDS = {
    "businesses": (
        "business_id",
        "nome",
        "cnpj",
        "categoria",
        "setor",
        "cidade",
        "estado",
        "endereco",
        "data_abertura",
        "num_funcionarios",
        "email",
        "telefone",
    ),
    "transactions": (
        "transaction_id",
        "business_id",
        "data_venda",
        "valor",
        "quantidade",
        "forma_pagamento",
        "canal",
        "avaliacao",
    ),
}
FEED_IDS = {"businesses": "business_id", "transactions": "transaction_id"}

# Delivered records of both feeds share one schema; fields specific to the other feed are null.
RECORD_FIELDS = tuple(
    dict.fromkeys(FEED_FIELDS["businesses"] + FEED_FIELDS["transactions"])
)

# `seq` is a record's position in its feed. It determines which duplicate is kept and the order
# of surrogate keys, so results never depend on physical row order.
RAW = {
    feed: struct(seq=LONG, **dict.fromkeys(names, TEXT))
    for feed, names in FEED_FIELDS.items()
}
STAGING = {
    feed: struct(seq=LONG, **dict.fromkeys(names, TEXT), data_ingestao=TimestampType())
    for feed, names in FEED_FIELDS.items()
}

DELIVERED_FILES = struct(drop_id=LONG, file_name=TEXT, content=TEXT)
API_PAGES = struct(drop_id=LONG, feed=TEXT, page_offset=LONG, page_limit=INT, body=TEXT)
FAILED_REQUESTS = struct(drop_id=LONG, feed=TEXT, page_offset=LONG, motivo=TEXT)

DIM_CATEGORY = struct(category_key=LONG, categoria=TEXT, setor=TEXT)

DIM_TIME = struct(
    date_key=LONG,
    data=DATE,
    ano=INT,
    mes=INT,
    dia=INT,
    trimestre=INT,
    dia_semana=INT,
    nome_mes=TEXT,
    nome_dia_semana=TEXT,
    fim_semana=INT,
)

DIM_BUSINESS = struct(
    business_key=LONG,
    business_id=TEXT,
    nome=TEXT,
    cnpj=TEXT,
    categoria=TEXT,
    categoria_key=LONG,
    cidade=TEXT,
    estado=TEXT,
    regiao=TEXT,
    endereco=TEXT,
    data_abertura=DATE,
    num_funcionarios=INT,
    email=TEXT,
    telefone=TEXT,
)

FACT_SALES = struct(
    sale_key=LONG,
    transaction_id=TEXT,
    business_key=LONG,
    date_key=LONG,
    valor=DOUBLE,
    quantidade=DOUBLE,
    ticket_medio=DOUBLE,
    forma_pagamento=TEXT,
    canal=TEXT,
    avaliacao=DOUBLE,
    batch_id=TEXT,
)

BUSINESS_METRICS = struct(
    business_key=LONG,
    receita_total=DOUBLE,
    qtd_vendas=LONG,
    ticket_medio=DOUBLE,
    avaliacao_media=DOUBLE,
    ultima_venda=LONG,
    nome=TEXT,
    categoria=TEXT,
    cidade=TEXT,
    estado=TEXT,
    regiao=TEXT,
)

EXECUTIONS = struct(
    execution_id=LONG,
    data_execucao=TimestampNTZType(),
    etapa=TEXT,
    status=TEXT,
    registros=LONG,
    duracao_seg=DOUBLE,
    detalhes=TEXT,
)

STAR = {
    "dim_category": DIM_CATEGORY,
    "dim_time": DIM_TIME,
    "dim_business": DIM_BUSINESS,
    "fact_sales": FACT_SALES,
}

WAREHOUSE = {
    "stg_businesses": STAGING["businesses"],
    "stg_transactions": STAGING["transactions"],
    **STAR,
    "executions": EXECUTIONS,
}
