"""Union DataFrames by column name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from orderloom.functions.names import disambiguate_column_names
from orderloom.functions.sql import literal, quote
from orderloom.functions.types import cast_to_common_type, resolve_common_type


def merged_types(dfs: Iterable[DataFrame]) -> dict[str, str]:
    """Map every input column to its common type across the DataFrames, in order of first appearance."""
    types_by_column = defaultdict(list)
    for df in dfs:
        for name, dtype in df.dtypes:
            types_by_column[name].append(dtype)
    return {
        name: resolve_common_type(dtypes) for name, dtypes in types_by_column.items()
    }


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping duplicates, widening types and filling missing columns with null.

    Column matching is case-sensitive. Columns that differ only in case are kept separate under numbered names.
    """
    types = merged_types(dfs)
    aliases = dict(zip(types, disambiguate_column_names(list(types))))

    def align_schema(df: DataFrame) -> DataFrame:
        cast_exprs = {
            name: cast_to_common_type(quote(name), dtype, types[name])
            for name, dtype in df.dtypes
        }
        return df.selectExpr(
            *(
                f"CAST({cast_exprs.get(name, 'NULL')} AS {types[name]}) AS {quote(aliases[name])}"
                for name in types
            )
        )

    return union_all([align_schema(df) for df in dfs])


def union_tables_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "source_table"
) -> DataFrame:
    """Apply ``union_tables``, prepending a column with the name of each row's source table."""
    return union_tables(
        [
            df.selectExpr(f"{literal(name)} AS {source_column}", "*")
            for name, df in tables.items()
        ]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since chaining makes Spark reanalyze the growing plan for each one."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
