"""Withholding detail: per company, account and counterparty, the tax withheld,
its taxable base and its concept, computed from ledger postings.

Plan shape (one lazy chain, no Python evaluation):

1. scope filters on the movements scan (period, account subtree and length,
   company range) - pushed into Parquet;
2. the filer's companies as a semi-join (broadcast behind a size check);
3. one row per ``posting_id``;
4. partial sums per balance key - every later join then sees one row per
   key, so no join is skewed by a hot counterparty or company;
5. left joins to current balances, parties and accounts, inner join to
   companies;
6. the eleven-column grouping, the rule table, the derived figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators import filters as flt
from ..operators import joins as J
from ..operators.aggregations import sum_movements
from ..operators.ledger import current_balances, distinct_postings, postings_by_balance_key
from ..schemas import BALANCE_KEY, DETAIL, DETAIL_GROUP_KEY
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables

POSTING_COLUMNS = ["posting_id", *BALANCE_KEY, "amount"]


def _in_scope(df: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Period range, withholding subtree, leaf length and company range."""
    df = flt.filter_range(df, "period", cfg.period_from, cfg.period_to)
    df = flt.filter_account_prefix(df, cfg.account_prefix)
    df = flt.filter_leaf_accounts(df, cfg.leaf_length)
    return flt.filter_range(df, "company_id", cfg.company_from, cfg.company_to)


def filer_companies(companies: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Companies reported by the configured filer, or by any filer when it is None."""
    c = companies.select("company_id", "company_name", "filer_tax_id").where(F.col("filer_tax_id").isNotNull())
    if cfg.filer_tax_id is not None:
        c = c.where(F.col("filer_tax_id") == F.lit(cfg.filer_tax_id))
    return c


def scoped_movements(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The postings in the detail's scope, once per ``posting_id``, all columns unchanged."""
    return distinct_postings(_in_scope(tables.movements, cfg))


def scoped_postings(tables: LedgerTables, cfg: ReportConfig, movements: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Postings in scope of companies reported by the filer, narrowed to the columns the detail needs and ``also``."""
    mv = _in_scope((movements if movements is not None else tables.movements).select(*POSTING_COLUMNS, *also), cfg)
    companies = bounded_broadcast(filer_companies(tables.companies, cfg).select("company_id"), small=tables.small("companies"))
    return distinct_postings(mv.join(companies, "company_id", "left_semi"))


def detail_group_sums(
    tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG, with_filer: bool = False, movements: DataFrame | None = None
) -> DataFrame:
    """The detail's grouped postings before rules.

    One row per distinct (account, tax_id, party_name, party_type,
    description, company_id, company_name, opening, stored_closing, period,
    chart_id); parties sharing these merge even with different party_id.
    ``movement`` is the sum of amounts (NULL when all are NULL) and
    ``postings`` the number of joined rows.  With ``with_filer`` the
    company's filer leads as an extra (functionally dependent) key.
    """
    per_key = postings_by_balance_key(scoped_postings(tables, cfg, movements))
    rows = with_master_data(J.join_balances(per_key, current_balances(scoped_balances(tables, cfg))), tables, cfg)
    keys = ("filer_tax_id",) if with_filer else ()
    return sum_movements(rows, amount="movement", count="postings", keys=keys)


def scoped_balances(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """All extractions of the balances in the detail's scope."""
    return _in_scope(tables.balances.select(*BALANCE_KEY, "opening", "closing", "extracted_at"), cfg)


def with_master_data(rows: DataFrame, tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """Adds counterparty, account description, and company with filer to rows with the balance key."""
    rows = J.join_parties(rows, tables.parties, small=tables.small("parties"))
    rows = J.join_accounts(rows, tables.accounts, small=tables.small("accounts"))
    companies = bounded_broadcast(filer_companies(tables.companies, cfg), small=tables.small("companies"))
    return rows.join(companies, "company_id", "inner")


def withholding_from_groups(
    groups: DataFrame,
    rules: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    rules_small: bool | None = None,
    leading: tuple[str, ...] = (),
) -> DataFrame:
    """Applies the rule table to grouped postings and returns the detail layout (after ``leading`` columns).

    Order matters and follows the filed report: allow-list by rule, company
    deny-list, figures, drop settled (keeping NULL), then consolidation
    relabels rows without re-aggregating them, then the concept label.
    """
    df = J.join_rules(groups, rules, small=rules_small)
    df = flt.drop_listed(df, "company_id", cfg.detail_excluded)
    closing = X.closing_balance("movement", "opening")
    amount = X.reportable_amount(closing, absolute=True)
    df = df.select(
        *leading, *DETAIL_GROUP_KEY, "concept",
        closing.alias("closing"),
        amount.alias("amount"),
        X.taxable_base(amount, "rate").alias("base"),
        X.signed_withholding(amount, "sign").alias("withheld"),
    )
    df = flt.drop_settled(df, "closing")
    company_id, company_name = F.col("company_id"), F.col("company_name")
    for rule in cfg.consolidations:
        company_id = X.consolidated_company_id(company_id, "company_name", rule)
    for rule in cfg.consolidations:
        company_name = X.consolidated_company_name(company_id, company_name, rule)
    derived = {
        "company_id": company_id,
        "company_name": company_name,
        "concept_type": X.concept_type_label("concept", "party_type"),
    }
    return df.select(
        *leading,
        *[(derived[f.name] if f.name in derived else F.col(f.name)).cast(f.dataType).alias(f.name) for f in DETAIL.fields],
    )


def withholding_detail(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The detail dataset of one filer and period range, in the sixteen-column layout."""
    groups = detail_group_sums(tables, cfg)
    return withholding_from_groups(groups, tables.rules, cfg, tables.small("withholding_rules"))


def multi_filer_detail(
    tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG, movements: DataFrame | None = None, for_all: bool = True
) -> DataFrame:
    """The detail for every filer and period in one run, the (pre-consolidation) filer leading."""
    if for_all:
        cfg = cfg.for_all_filers()
    groups = detail_group_sums(tables, cfg, with_filer=True, movements=movements)
    return withholding_from_groups(groups, tables.rules, cfg, tables.small("withholding_rules"), leading=("filer_tax_id",))


def detail_rejects(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Grouped postings in scope that the detail drops, with the first reason.

    ``no_rule`` (no exact rule description), ``excluded_company``, then
    ``settled`` (movement plus opening is 0; NULLs are never settled).
    """
    groups = detail_group_sums(tables, cfg)
    rules = bounded_broadcast(
        tables.rules.select("description", F.lit(True).alias("_has_rule")), small=tables.small("withholding_rules")
    )
    df = groups.join(rules, "description", "left")
    reason = (
        F.when(F.col("_has_rule").isNull(), F.lit("no_rule"))
        .when(F.col("company_id").isin(list(cfg.detail_excluded)), F.lit("excluded_company"))
        .when((F.col("movement") + F.col("opening")) == 0, F.lit("settled"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *DETAIL_GROUP_KEY, "movement", "reason"
    )


def detail_reference_layout(detail: DataFrame) -> DataFrame:
    """The detail under its filed headers, in filing order."""
    from ..config import DETAIL_HEADERS
    from ..operators.projections import project_as

    return project_as(detail, DETAIL_HEADERS)
