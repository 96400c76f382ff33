"""The vocabulary in which tables are declared."""

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column. ``max_length`` counts code points."""

    name: str
    type: DataType
    required: bool
    max_length: int | None


def required(name: str, data_type: DataType, max_length: int | None = None) -> Field:
    return Field(name, data_type, True, max_length)


def optional(name: str, data_type: DataType, max_length: int | None = None) -> Field:
    return Field(name, data_type, False, max_length)


@dataclass(frozen=True)
class Rule:
    """A SQL condition on one row. ``kind`` is 'required', 'length' or 'check'.

    ``subject`` is the column that the rule is about, or the name of the check.
    """

    kind: str
    subject: str
    condition: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.subject}"

    @property
    def broken(self) -> str:
        """SQL that is true for a row that breaks the rule. A condition that is null passes."""
        return f"(({self.condition}) IS FALSE)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, business key, named checks and, for a dimension, its surrogate key.

    ``dated_by`` is the time or date key by whose month the stored table is partitioned.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    checks: Mapping[str, str] = dataclasses.field(default_factory=dict)
    surrogate: str | None = None
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        """The declared types. Columns are nullable here, because files enforce nothing."""
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    @property
    def rules(self) -> list[Rule]:
        """Every rule that can be tested on a single row."""
        rules = []
        for column in self.fields:
            if column.required:
                rules.append(
                    Rule("required", column.name, f"{column.name} IS NOT NULL")
                )
            if column.max_length:
                rules.append(
                    Rule(
                        "length",
                        column.name,
                        f"length({column.name}) <= {column.max_length}",
                    )
                )
        return rules + [
            Rule("check", name, condition) for name, condition in self.checks.items()
        ]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
