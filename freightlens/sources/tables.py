"""Declared schemas of the freight tables and typed loading.

Each table is read with the names and types it was declared with; nothing is
inferred. Identifiers are text codes compared byte for byte (Spark's default
binary collation), money is ``decimal(18,2)``, weights and feet
``decimal(12,3)`` and unit prices ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY = T.StringType()
TEXT = T.StringType()
MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 3)
PRICE = T.DecimalType(12, 2)
DATE = T.DateType()
STAMP = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "destinations": _schema(("destination_id", KEY), ("destination_name", TEXT)),
    "client_accounts": _schema(("client_id", KEY), ("client_name", TEXT), ("phone", TEXT),
                               ("notes", TEXT)),
    "shipments": _schema(("shipment_id", KEY), ("ship_date", STAMP), ("label", TEXT),
                         ("destination_id", KEY), ("declared_status", TEXT),
                         ("declared_reception", STAMP)),
    "parcels": _schema(("parcel_id", KEY), ("client_id", KEY), ("shipment_id", KEY),
                       ("weight_kg", QTY), ("price_per_kg", PRICE), ("details", TEXT)),
    "payments": _schema(("payment_id", KEY), ("payment_date", DATE), ("client_id", KEY),
                        ("amount", MONEY), ("reason", TEXT)),
    "expenses": _schema(("expense_id", KEY), ("expense_date", DATE), ("shipment_id", KEY),
                        ("container_id", KEY), ("description", TEXT), ("amount", MONEY)),
    "receptions": _schema(("reception_id", KEY), ("reception_date", DATE), ("shipment_id", KEY),
                          ("container_id", KEY), ("notes", TEXT)),
    "budgets": _schema(("budget_id", KEY), ("budget_date", DATE), ("amount", MONEY)),
    "dispatches": _schema(("dispatch_id", KEY), ("dispatch_date", DATE), ("destination_id", KEY),
                          ("notes", TEXT)),
    "containers": _schema(("container_id", KEY), ("capacity_feet", QTY), ("dispatch_id", KEY),
                          ("color", TEXT), ("notes", TEXT), ("container_number", TEXT)),
    "container_packages": _schema(("package_id", KEY), ("description", TEXT), ("client_id", KEY),
                                  ("weight_kg", QTY), ("feet", QTY), ("price_per_foot", PRICE),
                                  ("container_id", KEY)),
    "container_payments": _schema(("payment_id", KEY), ("payment_date", DATE), ("amount", MONEY),
                                  ("client_id", KEY), ("container_id", KEY), ("voucher", TEXT)),
}

# The twelve operational tables in load order.
FREIGHT_TABLES = tuple(SCHEMAS)

# Tables whose first column is declared the primary key (receptions and budgets
# declare none).
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name
    for name, schema in SCHEMAS.items()
    if name not in ("receptions", "budgets")
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one exported table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with its declared names and types, never inferred."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one of the freight tables from an export folder."""
    return load_table(spark, table_path(base_dir, name), SCHEMAS[name])


def read_parquet(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load any other table of an export folder with the schema stored in its files."""
    return spark.read.parquet(table_path(base_dir, name))


class FreightTables:
    """Lazy access to the freight tables of one export folder.

    ``tables.parcels`` scans ``parcels`` on first use; nothing is read until a
    job's action runs, so Catalyst prunes columns and pushes filters into each
    scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "FreightTables":
        """The same tables with some replaced, for instance by already cleaned versions."""
        other = FreightTables(self.spark, self.base_dir)
        other._cache = {**self._cache, **frames}
        return other
