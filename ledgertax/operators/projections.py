"""Column selection, renaming, constants and fixed layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects the keys of ``mapping`` in order, renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def stamp_constants(df: DataFrame, values: Mapping[str, tuple]) -> DataFrame:
    """Adds constant columns given as ``name -> (value, spark type)``."""
    return df.withColumns({name: F.lit(value).cast(dtype) for name, (value, dtype) in values.items()})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Puts rows into a fixed layout: columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def consolidate_companies(df: DataFrame, rules, id_column: str = "company_id", name_column: str = "company_name") -> DataFrame:
    """Relabels rows of related companies under their consolidating company, without re-aggregating.

    First every rule moves rows whose name contains its pattern to the
    target code; then all rows under a target code take the target name.
    """
    from ..functions.scalar import consolidated_company_id, consolidated_company_name

    company_id, company_name = F.col(id_column), F.col(name_column)
    for rule in rules:
        company_id = consolidated_company_id(company_id, name_column, rule)
    for rule in rules:
        company_name = consolidated_company_name(company_id, company_name, rule)
    return df.withColumns({id_column: company_id, name_column: company_name})
