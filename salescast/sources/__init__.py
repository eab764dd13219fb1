"""Readers, writers and storage locations."""

from salescast.sources.sinks import (
    checkpoint_root,
    fresh_run_dir,
    output_path,
    output_root,
    reliable_checkpoint,
    replace_table,
    stored_table,
)
from salescast.sources.tables import (
    MENU_ITEMS,
    RAW_MENU_SCHEMA,
    RAW_SALES_SCHEMA,
    RESTAURANTS,
    RESTAURANTS_SCHEMA,
    SALES_TRAIN,
    TYPED_SALES_SCHEMA,
    csv_scan,
    jdbc_scan,
    read_menu,
    read_restaurants,
    read_sales,
    read_table,
    stream_sales,
    table_path,
)

__all__ = [
    "checkpoint_root",
    "fresh_run_dir",
    "output_path",
    "output_root",
    "reliable_checkpoint",
    "replace_table",
    "stored_table",
    "MENU_ITEMS",
    "RAW_MENU_SCHEMA",
    "RAW_SALES_SCHEMA",
    "RESTAURANTS",
    "RESTAURANTS_SCHEMA",
    "SALES_TRAIN",
    "TYPED_SALES_SCHEMA",
    "csv_scan",
    "jdbc_scan",
    "read_menu",
    "read_restaurants",
    "read_sales",
    "read_table",
    "stream_sales",
    "table_path",
]
