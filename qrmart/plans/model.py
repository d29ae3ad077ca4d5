"""Wiring of the whole star schema from the three input tables.

`PaymentModel` builds each table lazily, once, in dependency order:

    export lines -> bronze -> customers, issuers, terminals
    terminals -> master merchants, merchants (+ merchant registry)
    bronze + dimensions -> silver fact -> category list, merchant codes, gold fact
"""

from __future__ import annotations

from copy import copy
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from qrmart.plans import bronze as B
from qrmart.plans.categories import build_mcc_dim
from qrmart.plans.dimensions import (
    build_customer_dim,
    build_issuer_dim,
    build_master_merchant_dim,
    build_merchant_dim,
    build_terminal_dim,
)
from qrmart.plans.fact import backfill_merchant_mcc, build_silver_fact
from qrmart.plans.gold import build_gold_fact
from qrmart.sources.tables import materialize, read_with_schema, write_partitioned

LINES_TABLE = "qr_txn_raw"
REGISTRY_TABLE = "merchant_registry"
MCC_TABLE = "mcc_reference"
FRAUD_TABLE = "fraud_reports"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class PaymentModel:
    """Lazily built bronze, dimensions, silver and gold over one set of inputs."""

    def __init__(
        self,
        lines: DataFrame,
        registry: DataFrame | None = None,
        mcc_reference: DataFrame | None = None,
        as_of: datetime | None = None,
        existing_customers: DataFrame | None = None,
        existing_terminals: DataFrame | None = None,
    ):
        self.lines = lines
        self.registry = registry
        self.mcc_reference = mcc_reference
        self.as_of = as_of or datetime.now().replace(microsecond=0)
        self.existing_customers = existing_customers
        self.existing_terminals = existing_terminals

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> PaymentModel:
        """Inputs stored as `<folder>/<table>.parquet`."""
        return cls(
            read_table(spark, folder, LINES_TABLE),
            read_table(spark, folder, REGISTRY_TABLE),
            read_table(spark, folder, MCC_TABLE),
            **kwargs,
        )

    def keeping(self, **tables: DataFrame) -> PaymentModel:
        """The same model with these tables in place of its own; what depends on them is built from them."""
        other = copy(self)
        other.__dict__ = {k: v for k, v in self.__dict__.items() if k not in ("keyed_lines", "silver", "merchants", "categories", "gold")} | tables
        return other

    @cached_property
    def spread_lines(self) -> DataFrame:
        """The export lines, spread over the cluster when the input has too few splits.

        A large input arrives as many file splits and is parsed where it is
        read.  An input with fewer splits than the cluster has cores (one big
        unsplittable file) is redistributed first, so that parsing every cell
        does not run in a handful of tasks.
        """
        spark = self.lines.sparkSession
        cores = spark.sparkContext.defaultParallelism
        if self.lines.rdd.getNumPartitions() < cores:
            return self.lines.repartition(cores)
        return self.lines

    @cached_property
    def checked_lines(self) -> DataFrame:
        """Every export line typed and checked against the landing layout, stored once.

        Materialised in the reliable checkpoint folder: bronze and the
        rejected lines both come from it, every dimension and the fact read
        bronze, and parsing the cells is the costliest step.
        """
        return materialize(B.checked_typed_lines(self.spread_lines), "checked-lines")

    @cached_property
    def bronze_lines(self) -> DataFrame:
        """Typed accepted lines without ids (what downstream tables read)."""
        return B.accepted_from_checked(self.checked_lines)

    @cached_property
    def bronze(self) -> DataFrame:
        """Typed accepted lines numbered 1..n in bronze order."""
        return B.number_bronze(self.bronze_lines)

    @cached_property
    def rejects(self) -> DataFrame:
        return B.rejected_from_checked(self.checked_lines)

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_dim(self.bronze_lines, self.existing_customers, self.as_of)

    @cached_property
    def terminals(self) -> DataFrame:
        return build_terminal_dim(self.bronze_lines, self.existing_terminals, self.as_of)

    @cached_property
    def issuers(self) -> DataFrame:
        return build_issuer_dim(self.bronze_lines)

    @cached_property
    def masters(self) -> DataFrame:
        return build_master_merchant_dim(self.terminals)

    @cached_property
    def merchants_base(self) -> DataFrame:
        """Merchants before their category codes are filled in."""
        return build_merchant_dim(self.terminals, self.registry)

    @cached_property
    def keyed_lines(self) -> DataFrame:
        """The silver fact before it is stored."""
        return build_silver_fact(
            self.bronze_lines, self.customers, self.terminals, self.issuers, self.merchants_base, self.masters,
            self.as_of,
        )

    @cached_property
    def silver(self) -> DataFrame:
        """The silver fact, materialised once: merchants, categories and gold all read it."""
        return materialize(self.keyed_lines, "silver")

    def storing_silver(self, path: str) -> PaymentModel:
        """Store the silver fact at `path`, by year and month; the model that reads it there.

        Unless the fact is stored elsewhere already, this is its only copy.
        """
        fact = self.silver if "silver" in self.__dict__ else self.keyed_lines
        write_partitioned(fact, path)
        return self.keeping(silver=read_with_schema(fact.sparkSession, path, fact.schema))

    def silver_columns(self, *columns: str) -> DataFrame:
        """Some columns of the silver fact, for a report that needs no others.

        Unless the whole fact is stored already, only these columns (and the
        keys) go through the joins and are stored.
        """
        if "silver" in self.__dict__:
            return self.silver.select(*columns)
        return materialize(self.keyed_lines.select(*columns), "silver-columns")

    def gold_columns(self, *columns: str) -> DataFrame:
        """Some columns of the gold fact, as `silver_columns` gives those of silver."""
        if "silver" in self.__dict__:
            return self.gold.select(*columns)
        return materialize(build_gold_fact(self.keyed_lines).select(*columns), "gold-columns")

    @cached_property
    def merchants(self) -> DataFrame:
        """The final merchant dimension, with domestic and international codes."""
        return backfill_merchant_mcc(self.merchants_base, self.silver)

    @cached_property
    def categories(self) -> DataFrame:
        return build_mcc_dim(self.mcc_reference, self.silver)

    @cached_property
    def gold(self) -> DataFrame:
        return build_gold_fact(self.silver)
