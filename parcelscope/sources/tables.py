"""Reading the marketplace sources into DataFrames bound by column name.

A source folder holds one entry per table, named after the table: a Parquet
file or folder ``<table>.parquet``, or a headed CSV ``<table>.csv``.  Columns
bind by header name, never by position; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from parcelscope.functions.columns import to_cents
from parcelscope.sources import schema as S


class SourceError(ValueError):
    """A source table is missing or lacks a required column."""


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The table as landed, with empty text turned into NULL."""
    return blanks_to_null(read_landed(spark, source_dir, table, fmt))


def read_landed(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The table exactly as landed.

    CSV is read as text only (no inference), honouring quotes, doubled quotes
    and embedded newlines, and failing on malformed rows.
    """
    path = table_path(source_dir, table, fmt)
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        elif fmt == "csv":
            return (
                spark.read.option("header", True)
                .option("multiLine", True)
                .option("escape", '"')
                .option("mode", "FAILFAST")
                .option("enforceSchema", False)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        else:
            raise SourceError(f"unsupported source format {fmt!r}")
    except SourceError:
        raise
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceError(f"missing source table {table} at {path}") from exc
        raise


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn empty text into NULL in every string column; keep other white space.

    Written as one SQL projection so building it costs one call into the
    JVM however many columns the table has.
    """
    exprs = [
        f"nullif({_quoted(f.name)}, '') AS {_quoted(f.name)}" if isinstance(f.dataType, StringType)
        else _quoted(f.name)
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def missing_columns(df: DataFrame, table: str) -> list[str]:
    present = set(df.columns)
    return [c for c in S.SPECS[table].columns if c not in present]


def bind(df: DataFrame, table: str) -> DataFrame:
    """Cast the required columns to their declared types by name, keeping
    every other column unchanged and in place."""
    missing = missing_columns(df, table)
    if missing:
        raise SourceError(f"{table} lacks required column(s): {', '.join(missing)}")
    types = dict(S.SPECS[table].required)
    actual = dict(df.dtypes)
    if all(actual[c] == t for c, t in types.items()):
        return df
    exprs = [
        f"try_cast({_quoted(c)} AS {types[c]}) AS {_quoted(c)}" if c in types and actual[c] != types[c]
        else _quoted(c)
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def typed_items(items: DataFrame) -> DataFrame:
    """Items with exact integer-cent columns derived from the money text."""
    return items.withColumns(
        {"price_cents": to_cents("price"), "freight_cents": to_cents("freight_value")}
    )


class Sources:
    """The seven bound source tables, each read on first use.

    ``items`` carries the exact cent columns.  A job that needs only orders
    never lists or reads the other tables.
    """

    def __init__(self, loader):
        self._loader = loader
        self._raw: dict[str, DataFrame] = {}
        self._bound: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as landed (empty text already NULL), before binding."""
        if name not in self._raw:
            self._raw[name] = self._loader(name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._bound:
            df = bind(self.raw(name), name)
            self._bound[name] = typed_items(df) if name == S.ITEMS else df
        return self._bound[name]

    orders = property(lambda self: self.table(S.ORDERS))
    customers = property(lambda self: self.table(S.CUSTOMERS))
    items = property(lambda self: self.table(S.ITEMS))
    reviews = property(lambda self: self.table(S.REVIEWS))
    sellers = property(lambda self: self.table(S.SELLERS))
    products = property(lambda self: self.table(S.PRODUCTS))
    translation = property(lambda self: self.table(S.TRANSLATION))

    def by_table(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in S.SOURCE_TABLES}


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Bind already-read raw frames, keyed by table name, into ``Sources``."""
    return Sources(lambda name: blanks_to_null(frames[name]))


def read_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet", tables=None) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t, fmt) for t in (tables or S.SOURCE_TABLES)}


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """Bind the seven tables of a source folder by name and derive exact cents.

    Each table is read when first used; a missing table or required column
    fails the job at that point, before any Spark job runs.  Nothing is
    deduplicated or dropped.
    """
    return Sources(lambda name: read_raw(spark, source_dir, name, fmt))


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables (sources, facts or cubes) to ad hoc Spark SQL by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
