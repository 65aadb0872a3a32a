"""Reading and conforming tables.

A folder of tables holds one Parquet file or folder per table,
``{folder}/{name}.parquet``.  ``read_table`` returns the table as stored;
``conform`` fits any frame to a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder``.

    The scan is lazy: only the columns and rows a query uses are read, because
    Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, ddl: str, nan_as_null: bool = True) -> DataFrame:
    """Fit ``df`` to a declared schema.

    Columns are taken by name and cast to their declared types; a declared
    column the input lacks becomes NULL; extra columns are dropped.  With
    ``nan_as_null`` every NaN in a double column becomes NULL.  Text is left
    exactly as stored.
    """
    present = set(df.columns)
    out = []
    for field in schemas.struct(ddl).fields:
        if field.name in present:
            col = F.col(field.name).cast(field.dataType)
            if nan_as_null and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                col = F.when(F.isnan(col), F.lit(None).cast(field.dataType)).otherwise(col)
        else:
            col = F.lit(None).cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)
