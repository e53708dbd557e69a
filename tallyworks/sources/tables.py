"""Input tables and their declared schemas.

Explicit schemas avoid inference from Parquet footers on every read and let streaming reads use the same types.
"""

from pyspark.sql import DataFrame, SparkSession

# Metrics for each company report type, in the order they appear in the downloaded data.
REPORT_FIGURES = {
    "basics": "profit total_cap float_cap pe pb roe gross_margin net_margin".split(),
    "performance": """eps revenue revenue_yoy revenue_qoq net_profit net_profit_yoy net_profit_qoq
        net_asset_per_share roe cash_flow_per_share gross_margin""".split(),
    "balance": "cash receivable inventory asset asset_yoy payable advances debt debt_yoy debt_ratio equity".split(),
    "profit": """net_profit net_profit_yoy revenue revenue_yoy operating_expense sale_expense admin_expense
        financial_expense total_expense operating_profit total_profit""".split(),
    "cashflow": """net_flow net_flow_yoy operating_flow operating_share investing_flow investing_share
        financing_flow financing_share""".split(),
}

_REPORT_STRUCTS = ", ".join(
    f"{report_type} struct<{', '.join(f'{metric}: double' for metric in metrics)}>"
    for report_type, metrics in REPORT_FIGURES.items()
)

SCHEMAS = {
    "ratings": "line_no long, user_id long, item_id long, rating int, rated_at long",
    "viewers": "user_id long, age int, gender string, occupation string, zip_code string",
    "samples": """sample_id long, x0 double, x1 double, x2 double, x3 double, x4 double, x5 double,
        y double, y_curve double, outcome int, category int""",
    "fund_quotes": "quote_no long, fetched_on date, code string, value_type string, rpt_date string, quote_text string",
    "stock_bars": """bar_no long, fetched_on date, code string, tran_date date, open_price double,
        close_price double, high_price double, low_price double, volume double, amplitude double,
        change_rate double, turnover_rate double""",
    "company_reports": f"""row_no long, fetched_on date, report_kind string, code string, stat_date date,
        short_name string, industry string, {_REPORT_STRUCTS},
        holders struct<holder: string, shares: double, share_pct: double, movement: string, change_pct: double>""",
    "host_metrics": """hostname string, ctime timestamp_ntz, stored_at timestamp_ntz, cluster_name string,
        is_master boolean, mem_total long, mem_used long, mem_actual_used long, mem_actual_free long,
        cpu_sys double, cpu_user double, cpu_idle double""",
    "job_status": """job_id string, dt date, job_type int, cmd string, parameter_str string, status int,
        parent_ids array<string>, set_tables array<string>""",
    "warehouse_objects": """obj_id long, schema_name string, obj_name string, obj_kind string, parent_id long,
        partition_kind string, num_rows long, size_bytes long,
        column_list array<struct<col_name: string, col_type: string, col_default: string, col_rule: string>>,
        body string, max_value decimal(28, 0), data_dates array<date>""",
    "warehouse_log": """log_no long, logged_at timestamp_ntz, user_name string, class_name string, sub_type string,
        action_name string, schema_name string, obj_name string, statement_text string""",
    "mail_messages": """msg_id long, received_at timestamp_ntz, folder string, sender_name string, sender_box string,
        receivers array<struct<display_name: string, box: string>>, copy_to array<string>, title string,
        body string, attachments array<string>""",
    "raw_files": """file_id long, folder string, file_path string, file_name string, modified_at timestamp_ntz,
        file_bytes binary""",
    "procedure_lines": "row_no long, schema_name string, proc_name string, line_no int, line_text string",
    "table_constraints": "constraint_id long, obj_id long, constraint_text string",
    "source_tree": "file_id long, file_path string, is_sql_header boolean, file_bytes binary",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
