"""Declared schemas of the source extracts and the catalog tables.

A read is checked against these before any job runs, so a changed extract
fails loudly instead of silently producing wrong columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL = {
    "po_order": (
        "id BIGINT, code STRING, purchaser_id BIGINT, supplier_id BIGINT, purchaser_company_id BIGINT, "
        "status STRING, send_status SMALLINT, receive_status SMALLINT, audit_status SMALLINT, "
        "invoice_type SMALLINT, currency STRING, amount DECIMAL(18,4), freight_price DECIMAL(18,4), "
        "remark STRING, extend_content STRING, creator BIGINT, modifier BIGINT, create_time TIMESTAMP_NTZ, "
        "modify_time TIMESTAMP_NTZ, version INT, is_deleted TINYINT, pt DATE"
    ),
    "po_order_info": (
        "id BIGINT, order_id BIGINT, purchaser_id BIGINT, supplier_code STRING, supplier_name STRING, "
        "business_unit_name STRING, settle_company_name STRING, receiver_name STRING, receiver_mobile STRING, "
        "agent_name STRING, agent_email STRING, invoice_title_company_name STRING, create_time TIMESTAMP_NTZ, "
        "modify_time TIMESTAMP_NTZ, is_deleted TINYINT, pt DATE"
    ),
    "po_order_item": (
        "id BIGINT, order_id BIGINT, purchaser_id BIGINT, supplier_id BIGINT, product_id BIGINT, "
        "item_code STRING, serial_code INT, status STRING, count DECIMAL(18,4), cancel_count DECIMAL(18,4), "
        "tax_included_price DECIMAL(18,4), tax_excluded_price DECIMAL(18,4), tax_included_amount DECIMAL(18,4), "
        "tax_point DECIMAL(18,4), currency STRING, send_status SMALLINT, receive_status SMALLINT, creator BIGINT, "
        "modifier BIGINT, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, "
        "remark STRING, pt DATE"
    ),
    "po_item_detail": (
        "id BIGINT, order_id BIGINT, order_item_id BIGINT, purchaser_id BIGINT, name STRING, code STRING, "
        "description STRING, materiel_category_code STRING, materiel_category_name STRING, unit_name STRING, "
        "brand STRING, spec STRING, number DECIMAL(18,4), tax_included_price DECIMAL(18,4), "
        "create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, pt DATE"
    ),
    "ship_header": (
        "id BIGINT, code STRING, purchaser_id BIGINT, supplier_id BIGINT, status STRING, receive_status SMALLINT, "
        "return_status SMALLINT, express_name STRING, express_nos STRING, send_time TIMESTAMP_NTZ, "
        "estimated_arrive_time TIMESTAMP_NTZ, arrive_time TIMESTAMP_NTZ, amount DECIMAL(18,4), currency STRING, "
        "remark STRING, creator BIGINT, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, "
        "is_deleted TINYINT, pt DATE"
    ),
    "ship_item": (
        "id BIGINT, shipments_id BIGINT, order_id BIGINT, order_item_id BIGINT, purchaser_id BIGINT, "
        "supplier_id BIGINT, name STRING, send_count DECIMAL(18,4), tax_included_price DECIMAL(18,4), "
        "tax_included_amount DECIMAL(18,4), tax_rate STRING, status STRING, receive_status SMALLINT, "
        "return_status SMALLINT, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, "
        "pt DATE"
    ),
    "ship_receipt": (
        "id BIGINT, shipments_id BIGINT, order_id BIGINT, order_item_id BIGINT, purchaser_id BIGINT, "
        "received_count DECIMAL(18,4), rejected_count DECIMAL(18,4), warehouse STRING, creator BIGINT, "
        "receive_time TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, pt DATE"
    ),
    "ct_contract": (
        "id BIGINT, code STRING, name STRING, purchaser_id BIGINT, supplier_id BIGINT, status STRING, "
        "amount DECIMAL(18,4), currency STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
        "items ARRAY<STRUCT<id: BIGINT, product_id: BIGINT, name: STRING, count: DECIMAL(18,4), "
        "tax_included_price: DECIMAL(18,4)>>, creator BIGINT, remark STRING, create_time TIMESTAMP_NTZ, "
        "modify_time TIMESTAMP_NTZ, version INT, is_deleted TINYINT, pt DATE"
    ),
    "fin_invoice": (
        "id BIGINT, code STRING, order_id BIGINT, contract_id BIGINT, purchaser_id BIGINT, supplier_id BIGINT, "
        "invoice_type SMALLINT, status STRING, amount DECIMAL(18,4), tax_amount DECIMAL(18,4), currency STRING, "
        "invoice_time TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, pt DATE"
    ),
    "fin_payment": (
        "id BIGINT, invoice_id BIGINT, purchaser_id BIGINT, status STRING, amount DECIMAL(18,4), method STRING, "
        "pay_time TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, is_deleted TINYINT, pt DATE"
    ),
    "sys_user": (
        "id BIGINT, name STRING, user_code STRING, org_name STRING, mobile STRING, email STRING, "
        "is_deleted TINYINT, modify_time TIMESTAMP_NTZ"
    ),
    "meta_table": (
        "file_path STRING, table_name STRING, layer STRING, source_db STRING, source_table STRING, "
        "logic_summary STRING, description STRING, `group` STRING, "
        "columns ARRAY<STRUCT<name: STRING, type: STRING, comment: STRING, nullable: BOOLEAN, primary_key: BOOLEAN>>, "
        "relations ARRAY<STRUCT<target: STRING, `on`: STRING, cardinality: STRING>>, base_table STRING, "
        "joins ARRAY<STRUCT<`table`: STRING, `on`: STRING, type: STRING>>"
    ),
    "schema_column": (
        "table_schema STRING, table_name STRING, ordinal_position BIGINT, column_name STRING, data_type STRING, "
        "is_nullable STRING, column_default STRING, column_comment STRING, column_key STRING"
    ),
    "er_export": "export_id BIGINT, exported_at TIMESTAMP_NTZ, file_name STRING, body STRING",
    "meta_vector": "id BIGINT, text STRING, metadata_json STRING, embedding ARRAY<FLOAT>",
    "search_request": "request_id BIGINT, entity STRING, submitted_at TIMESTAMP_NTZ, embedding ARRAY<FLOAT>",
}

# The six extracts of the procurement source database, in load order.
EXTRACT_TABLES = ("po_order", "po_order_info", "po_order_item", "po_item_detail", "ship_header", "ship_item")

# Business group of each extract.
GROUP_OF = {
    "po_order": "po",
    "po_order_info": "po",
    "po_order_item": "po",
    "po_item_detail": "po",
    "ship_header": "ship",
    "ship_item": "ship",
    "ship_receipt": "ship",
    "ct_contract": "ct",
    "fin_invoice": "fin",
    "fin_payment": "fin",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


_SIMPLE = {
    "BIGINT": "LongType",
    "INT": "IntegerType",
    "SMALLINT": "ShortType",
    "TINYINT": "ByteType",
    "STRING": "StringType",
    "DATE": "DateType",
    "TIMESTAMP_NTZ": "TimestampNTZType",
    "DOUBLE": "DoubleType",
    "FLOAT": "FloatType",
    "BOOLEAN": "BooleanType",
}


def flat_schema(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` list, usable before a session exists."""
    import re

    from pyspark.sql import types as T

    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, typ = part.strip().split(None, 1)
        typ = typ.strip().upper()
        m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", typ)
        if m:
            dtype = T.DecimalType(int(m.group(1)), int(m.group(2)))
        else:
            dtype = getattr(T, _SIMPLE[typ])()
        fields.append(T.StructField(name.strip("`"), dtype, True))
    return StructType(fields)
