"""The star schema as a MySQL script, for databases that a job can't reach.

The script is a folder of UTF-8 text parts; joined in the order of their names
they drop, recreate and fill the four tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from vitrine.operators.warehouse import DIMENSIONS, FACT_COLUMNS

#: Compares names byte by byte, so that none are taken for each other.
_TEXT = "LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
_WHOLE = ("id", "source_id", "category_id", "brand_id", "num_images", "has_discount", "sold_count", "stock_quantity")
_TEXTS = ("name", "scraped_at")


def table_definitions() -> list[str]:
    """The statements that drop and create the tables, products last created and first dropped."""
    names = ["products", *DIMENSIONS]
    out = ["SET NAMES utf8mb4;", "SET SESSION sql_mode = REPLACE(@@SESSION.sql_mode, 'NO_BACKSLASH_ESCAPES', '');"]
    out += [f"DROP TABLE IF EXISTS {name};" for name in names]
    out += [f"CREATE TABLE {name} (id BIGINT NOT NULL PRIMARY KEY, name {_TEXT}) ENGINE=InnoDB;" for name in DIMENSIONS]
    columns = [
        f"{c} {'BIGINT' if c in _WHOLE else _TEXT if c in _TEXTS else 'DOUBLE'}{' NOT NULL PRIMARY KEY' if c == 'id' else ''}"
        for c in FACT_COLUMNS
    ]
    columns += [f"FOREIGN KEY ({id_col}) REFERENCES {name} (id)" for name, (id_col, _) in DIMENSIONS.items()]
    return [*out, f"CREATE TABLE products ({', '.join(columns)}) ENGINE=InnoDB;"]


def plain_decimal(number: Column) -> Column:
    """A double in plain notation with the fewest digits that read back as the same value."""
    written = F.format_string("%.16e", number)
    for digits in (15, 14):
        shorter = F.format_string(f"%.{digits}e", number)
        written = F.when(shorter.cast("double") == number, shorter).otherwise(written)
    digits = F.regexp_replace(F.regexp_replace(written, "e.*|[-.]", ""), "(?<=.)0+$", "")
    whole = F.regexp_extract(written, "e(.*)$", 1).cast("int") + 1
    size, zero = F.length(digits), F.lit("0")
    text = (
        F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(zero, -whole), digits))
        .when(whole >= size, F.concat(digits, F.repeat(zero, whole - size)))
        .otherwise(F.concat(F.substr(digits, F.lit(1), whole), F.lit("."), F.substr(digits, whole + 1)))
    )
    return F.when(number == 0, zero).otherwise(F.concat(F.when(number < 0, "-").otherwise(""), text))


def literal(rows: DataFrame, name: str) -> Column:
    """A column as MySQL literals; null, NaN and infinite values are NULL."""
    column, kind = F.col(name), rows.schema[name].dataType
    if isinstance(kind, StringType):
        text = column
        for plain, escaped in (("\\", "\\\\"), ("'", "''"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        value = F.concat(F.lit("'"), text, F.lit("'"))
    elif isinstance(kind, (DoubleType, FloatType)):
        number = column.cast("double")
        value = F.when(~F.isnan(number) & (F.abs(number) != float("inf")), plain_decimal(number))
    else:
        value = column.cast("string")
    return F.coalesce(value, F.lit("NULL"))


def insert_statements(star: dict[str, DataFrame]) -> DataFrame:
    """(place, table_name, id, statement), one per row of the star; `place` orders the tables.

    A dimension id with several names keeps the smallest.
    """
    parts = []
    for place, name in enumerate([*DIMENSIONS, "products"], start=1):
        rows, columns = star[name], FACT_COLUMNS
        if name != "products":
            rows, columns = rows.groupBy("id").agg(F.min(DIMENSIONS[name][1]).alias("name")), ["id", "name"]
        values = F.concat_ws(", ", *[literal(rows, c) for c in columns])
        statement = F.concat(F.lit(f"INSERT INTO {name} VALUES ("), values, F.lit(");"))
        parts.append(rows.select(F.lit(place).alias("place"), F.lit(name).alias("table_name"), "id", statement.alias("statement")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_script(statements: DataFrame, path: str) -> None:
    """Write the definitions and then the statements, in the order of their tables, into a new folder."""
    spark = statements.sparkSession
    first = spark.createDataFrame([(0, k, line) for k, line in enumerate(table_definitions())], "place int, id long, statement string")
    lines = first.unionByName(statements.select("place", "id", "statement"))
    ordered = lines.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    ordered.select("statement").write.mode("errorifexists").text(path)
