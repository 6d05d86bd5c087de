"""Data-quality checks over the staged tables and the distributor mart.

The 38 declared rules are data (``RULES``). Four kinds exist:

* unique -- one violation per non-NULL value held by two or more rows;
* not_null -- one violation per row whose column is NULL;
* accepted_values -- one violation per distinct non-NULL value outside the
  list, compared exactly (case and spaces matter);
* relationships -- one violation per child row whose non-NULL key has no
  parent row.

The report is one Spark plan: all rules of a table are answered from one
aggregate that counts rows per column and value, so each table is scanned
once for its own rules and no check materialises its violating rows just to
count them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.staging import row_json


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships
    values: tuple = field(default=())
    parent: tuple[str, str] | None = None


def _rules() -> tuple[Check, ...]:
    rules: list[Check] = []

    def add(model, unique=(), not_null=(), accepted=(), relations=()):
        rules.extend(Check(model, c, "unique") for c in unique)
        rules.extend(Check(model, c, "not_null") for c in not_null)
        rules.extend(Check(model, c, "accepted_values", tuple(v)) for c, v in accepted)
        rules.extend(
            Check(model, c, "relationships", parent=(pm, pc)) for c, pm, pc in relations
        )

    add(
        "stg_transactions",
        unique=["transaction_id"],
        not_null=[
            "transaction_id",
            "product_id",
            "distributor_id",
            "salesperson_id",
            "revenue_ngn",
        ],
        accepted=[
            ("transaction_status", ["Completed", "Pending", "Returned"]),
            ("is_returned", [True, False]),
        ],
        relations=[
            ("product_id", "stg_products", "product_id"),
            ("salesperson_id", "stg_salespersons", "salesperson_id"),
        ],
    )
    add(
        "stg_products",
        unique=["product_id"],
        not_null=["product_id", "product_name", "unit_price_ngn", "unit_cost_ngn"],
        # Accepted product categories.
        accepted=[
            (
                "category",
                ["Beverages", "Snacks", "Dairy", "Cereals", "Condiments", "Uncategorized"],
            )
        ],
    )
    add(
        "stg_distributors",
        unique=["distributor_id"],
        not_null=["distributor_id", "distributor_name", "onboarding_date"],
        # Accepted distributor regions.
        accepted=[
            (
                "region",
                [
                    "Abuja",
                    "Lagos",
                    "North West",
                    "South East",
                    "South West",
                    "North East",
                    "Unknown Region",
                ],
            )
        ],
    )
    add(
        "stg_salespersons",
        unique=["salesperson_id"],
        not_null=["salesperson_id", "salesperson_name", "monthly_target_ngn"],
    )
    add(
        "stg_monthly_targets",
        unique=["record_id"],
        not_null=["record_id", "salesperson_id", "target_revenue_ngn", "achievement_pct"],
        relations=[("salesperson_id", "stg_salespersons", "salesperson_id")],
    )
    add(
        "stg_date",
        unique=["date_key"],
        not_null=["date_key", "year", "month"],
        accepted=[("month", list(range(1, 13)))],
    )
    add("distributor_summary_mart", not_null=["distributor_id", "total_revenue_ngn"])
    return tuple(rules)


RULES: tuple[Check, ...] = _rules()
CHECK_MODELS = tuple(dict.fromkeys(r.model for r in RULES))


def _select(rules, models, kind=None):
    wanted = set(models) if models else None
    return [
        r
        for r in rules
        if (kind is None or r.kind == kind) and (wanted is None or r.model in wanted)
    ]


def _text(c: Column) -> Column:
    return c.cast("string")


def _outside(check: Check) -> Column:
    c = F.col(check.column)
    return c.isNotNull() & ~c.isin(*check.values)


def unique_violations(tables: dict[str, DataFrame], models=None) -> DataFrame:
    """Key values held by more than one row: model, column_name, value, n_records."""
    parts = [
        tables[r.model]
        .filter(F.col(r.column).isNotNull())
        .groupBy(r.column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
        .select(
            F.lit(r.model).alias("model"),
            F.lit(r.column).alias("column_name"),
            _text(F.col(r.column)).alias("value"),
            "n_records",
        )
        for r in _select(RULES, models, "unique")
    ]
    return _union(parts)


def not_null_violations(tables: dict[str, DataFrame], models=None) -> DataFrame:
    """Rows with a NULL in a not-null column: model, column_name, record (JSON)."""
    parts = [
        tables[r.model]
        .filter(F.col(r.column).isNull())
        .select(
            F.lit(r.model).alias("model"),
            F.lit(r.column).alias("column_name"),
            row_json(tables[r.model]).alias("record"),
        )
        for r in _select(RULES, models, "not_null")
    ]
    return _union(parts)


def accepted_values_violations(tables: dict[str, DataFrame], models=None) -> DataFrame:
    """Distinct values outside the accepted list: model, column_name, value, n_records."""
    parts = [
        tables[r.model]
        .filter(_outside(r))
        .groupBy(r.column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(
            F.lit(r.model).alias("model"),
            F.lit(r.column).alias("column_name"),
            _text(F.col(r.column)).alias("value"),
            "n_records",
        )
        for r in _select(RULES, models, "accepted_values")
    ]
    return _union(parts)


def _orphan_keys(tables, r: Check) -> DataFrame:
    """Child keys without a parent, with how many child rows hold each."""
    parent_model, parent_col = r.parent
    parents = tables[parent_model].select(F.col(parent_col).alias(r.column)).distinct()
    return (
        tables[r.model]
        .filter(F.col(r.column).isNotNull())
        .groupBy(r.column)
        .agg(F.count(F.lit(1)).alias("n"))
        .join(parents, r.column, "left_anti")
    )


def relationship_violations(tables: dict[str, DataFrame], models=None) -> DataFrame:
    """Child rows whose key has no parent: model, column_name, value, parent_model."""
    parts = []
    for r in _select(RULES, models, "relationships"):
        parent_model, parent_col = r.parent
        parents = tables[parent_model].select(F.col(parent_col).alias(r.column))
        parts.append(
            tables[r.model]
            .filter(F.col(r.column).isNotNull())
            .join(parents.distinct(), r.column, "left_anti")
            .select(
                F.lit(r.model).alias("model"),
                F.lit(r.column).alias("column_name"),
                _text(F.col(r.column)).alias("value"),
                F.lit(parent_model).alias("parent_model"),
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


def value_counts(table: DataFrame, rules: list[Check]) -> DataFrame:
    """Rows per value of each column that the rules name, from one scan of the table.

    Rows are counted by (column_name, value) with map-side combining; NULL
    values count too. Values are text. Columns that only have to be filled are
    not told apart by value, so an amount costs two groups instead of one for
    each amount.
    """
    kinds: dict[str, set[str]] = {}
    for r in rules:
        kinds.setdefault(r.column, set()).add(r.kind)
    values = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.when(F.col(c).isNotNull(), F.lit("")) if found == {"not_null"} else _text(F.col(c))).alias("value"),
        )
        for c, found in kinds.items()
    ]
    return table.select(F.inline(F.array(*values))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _rule_table(tables: dict[str, DataFrame], rules: list[Check]) -> DataFrame:
    """The rules as rows: model, column_name, check_name, place."""
    rows = [
        F.struct(
            F.lit(r.model).alias("model"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.kind).alias("check_name"),
            F.lit(i).alias("place"),
        )
        for i, r in enumerate(rules)
    ]
    return tables[rules[0].model].sparkSession.range(1).select(F.inline(F.array(*rows)))


def quality_report(tables: dict[str, DataFrame], models=None) -> DataFrame:
    """One row per rule: model, column_name, check_name, failures, passed.

    Every rule follows from how many rows hold each value of its column, so a
    table is read once, and once more if others refer to it.
    """
    rules = _select(RULES, models)
    counts = _union(
        [
            value_counts(tables[m], [r for r in rules if r.model == m]).select(F.lit(m).alias("model"), "*")
            for m in dict.fromkeys(r.model for r in rules)
        ]
    )

    def of(r: Check) -> Column:
        return (F.col("model") == r.model) & (F.col("column_name") == r.column)

    outside = F.lit(False)
    for r in rules:
        if r.kind == "accepted_values":
            accepted = [str(v).lower() if isinstance(v, bool) else str(v) for v in r.values]
            outside = outside | (of(r) & ~F.col("value").isin(accepted))

    related = [r for r in rules if r.kind == "relationships"]
    parent = F.coalesce(*[F.when(of(r), F.lit(".".join(r.parent))) for r in related], F.lit(None).cast("string"))
    filled = F.col("value").isNotNull()
    # Values are needed further only where they refer to another table; ids, one for
    # nearly each row, end here.
    found = counts.groupBy(
        "model", "column_name", parent.alias("parent"), F.when(parent.isNotNull(), F.col("value")).alias("key")
    ).agg(
        F.sum(F.when(~filled, F.col("n"))).alias("not_null"),
        F.count_if(filled & (F.col("n") > 1)).alias("unique"),
        F.count_if(filled & outside).alias("accepted_values"),
        F.sum(F.when(filled, F.col("n"))).alias("filled"),
    )
    known = F.lit(None)
    if related:
        parents = _union(
            [
                tables[m].select(F.lit(f"{m}.{c}").alias("parent"), _text(F.col(c)).alias("key"))
                for m, c in dict.fromkeys(r.parent for r in related)
            ]
        )
        found = found.join(parents.distinct().withColumn("known", F.lit(True)), ["parent", "key"], "left")
        known = F.col("known")
    totals = found.groupBy("model", "column_name").agg(
        *[F.sum(k).alias(k) for k in ("not_null", "unique", "accepted_values")],
        F.sum(F.when(known.isNull(), F.col("filled"))).alias("relationships"),
    )
    failures = F.coalesce(
        *[F.when(F.col("check_name") == k, F.col(k)) for k in ("not_null", "unique", "accepted_values", "relationships")],
        F.lit(0),
    ).cast("bigint")
    return (
        _rule_table(tables, rules)
        .join(totals, ["model", "column_name"], "left")
        .withColumn("failures", failures)
        .withColumn("passed", F.col("failures") == 0)
        .orderBy("place")
        .select(*REPORT_COLUMNS)
    )


def _failures(tables: dict[str, DataFrame], r: Check) -> DataFrame:
    """One row with the number of failures of any check, under failures."""
    rows = tables[r.model].select(r.column)
    if r.kind == "not_null":
        return rows.agg(F.count_if(F.col(r.column).isNull()).alias("failures"))
    if r.kind == "relationships":
        return _orphan_keys(tables, r).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    values = rows.where(F.col(r.column).isNotNull()).groupBy(r.column).count()
    failed = F.col("count") > 1 if r.kind == "unique" else _outside(r)
    return values.agg(F.count_if(failed).alias("failures"))


def run_checks(tables: dict[str, DataFrame], rules: list[Check]) -> DataFrame:
    """The caller's own rules on any tables: table_name, column_name, check_name, failures, passed.

    unique counts repeated values, not_null rows, accepted_values distinct
    values, and relationships rows. Raises ValueError for a table, column or
    check that does not exist.
    """
    for r in rules:
        if r.kind not in ("unique", "not_null", "accepted_values", "relationships"):
            raise ValueError(f"unknown check {r.kind}")
        if r.kind == "relationships" and r.parent is None:
            raise ValueError(f"{r.model}.{r.column} needs a parent")
        for table, column in [(r.model, r.column), *([r.parent] if r.parent else [])]:
            if table not in tables or column not in tables[table].columns:
                raise ValueError(f"unknown column {table}.{column}")
    return _union(
        [
            _failures(tables, r).select(
                F.lit(r.model).alias("table_name"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.kind).alias("check_name"),
                F.col("failures").cast("bigint").alias("failures"),
                (F.col("failures") == 0).alias("passed"),
            )
            for r in rules
        ]
    )


def quality_gate(report: DataFrame) -> DataFrame:
    """One verdict row: checks_run, checks_failed, passed."""
    return report.agg(
        F.count(F.lit(1)).alias("checks_run"),
        F.count_if(F.col("failures") > 0).cast("bigint").alias("checks_failed"),
    ).withColumn("passed", F.col("checks_failed") == 0)
