"""The account roster and its upgrade milestones.

The roster is the set of alias keys of one cohort, read from the monthly
account-list workbooks.  Milestones are each roster account's first upgrade to a
service account, taken from the platform's notices and completed from a
hand-kept supplement.  Everything stays a DataFrame keyed by alias key; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions import cells as C
from revdesk.operators.latest import earliest_per_key


def roster_rows(roster_sheets: DataFrame) -> DataFrame:
    """Rows of the monthly roster sheets (their names carry a dot, like 2018.09)."""
    rows = roster_sheets.filter(F.col("sheet_name").contains("."))
    return rows.select(
        "file_name",
        "sheet_name",
        "row_index",
        C.cell_text(C.cell(L.COHORT_LABEL)).alias("label"),
        C.alias_key(C.cell_text(C.cell(L.ALIAS))).alias("alias"),
    )


def _label_blocks(rows: DataFrame) -> DataFrame:
    """Per sheet and label: first row and row count; candidates carry the cohort marker."""
    return (
        rows.groupBy("file_name", "sheet_name", "label")
        .agg(F.min("row_index").alias("first_row"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("candidate", F.coalesce(F.col("label").contains(L.COHORT_MARKER), F.lit(False)))
    )


def _chosen_labels(blocks: DataFrame) -> DataFrame:
    """The one candidate label per sheet whose block starts last."""
    return (
        blocks.filter("candidate")
        .groupBy("file_name", "sheet_name")
        .agg(F.max_by("label", "first_row").alias("label"))
    )


def cohort_roster(roster_sheets: DataFrame, labels: str = "last") -> DataFrame:
    """Distinct alias keys of the cohort.

    ``labels="last"``: per sheet only the cohort label whose block starts last
    counts (later blocks supersede earlier ones).  ``labels="all"``: every row
    with a cohort label counts.
    """
    rows = roster_rows(roster_sheets)
    cohort = rows.filter(F.col("label").contains(L.COHORT_MARKER))
    if labels == "last":
        chosen = _chosen_labels(_label_blocks(cohort))
        cohort = cohort.join(chosen, ["file_name", "sheet_name", "label"], "left_semi")
    elif labels != "all":
        raise ValueError(f"labels must be 'last' or 'all', not {labels!r}")
    return cohort.filter(F.col("alias").isNotNull()).select("alias").distinct()


def roster_label_audit(roster_sheets: DataFrame) -> DataFrame:
    """Every label of every roster sheet, whether it is a candidate and whether it is chosen."""
    blocks = _label_blocks(roster_rows(roster_sheets))
    chosen = _chosen_labels(blocks).withColumn("chosen", F.lit(True))
    return blocks.join(chosen, ["file_name", "sheet_name", "label"], "left").select(
        "file_name",
        "sheet_name",
        "label",
        "first_row",
        "row_count",
        "candidate",
        F.coalesce("chosen", F.lit(False)).alias("chosen"),
    )


def account_keys(accounts: DataFrame) -> DataFrame:
    """Accounts with their alias key; accounts without a usable alias are dropped."""
    return accounts.select("account_id", "nick_name", C.alias_key("alias").alias("alias")).filter(
        F.col("alias").isNotNull()
    )


def upgrade_notices(notifications: DataFrame) -> DataFrame:
    """Notices announcing an upgrade to a service account, addressed to one account."""
    return notifications.filter(
        (F.col("title") == L.UPGRADE_TITLE) & F.col("account_id").isNotNull()
    ).select("msg_id", "account_id", "update_time")


def first_milestone(notifications: DataFrame, accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """First upgrade notice per roster alias key.

    Earliest ``update_time`` wins, NULL times last, then the smaller account id
    and message id; accounts that share an alias key give one row.
    """
    notices = upgrade_notices(notifications).join(account_keys(accounts), "account_id")
    notices = notices.join(roster, "alias", "left_semi")
    first = earliest_per_key(
        notices,
        ["alias"],
        ["update_time", "account_id", "msg_id"],
        ["account_id", "nick_name", "update_time"],
    )
    return first.select(
        "alias",
        "account_id",
        "nick_name",
        F.col("update_time").alias("milestone_time"),
        F.to_date("update_time").alias("milestone_date"),
    )


def supplement_rows(supplement_sheets: DataFrame) -> DataFrame:
    """Hand-kept upgrade dates: first sheet, rows with a usable alias key."""
    d = C.cell(L.DATE)
    return (
        supplement_sheets.filter(F.col("sheet_index") == 0)
        .select(
            "file_name",
            "row_index",
            C.alias_key(C.cell_text(C.cell(L.ALIAS))).alias("alias"),
            C.cell_text(C.cell(L.ACCOUNT_NAME)).alias("nick_name"),
            C.cell_date(d).alias("milestone_date"),
        )
        .filter(F.col("alias").isNotNull())
    )


def milestone_register(first: DataFrame, roster: DataFrame, supplement: DataFrame) -> DataFrame:
    """Upgrade date per roster alias: notices first, the supplement for the rest.

    Notice rows (one per alias) and the roster's supplement rows are stacked and
    one row per alias is picked in a single aggregate: a notice always wins;
    otherwise the earliest supplement date (NULL last, then file name and row).
    The supplement is thus applied once, by key, and only where a notice is
    missing; ``first`` is evaluated once.
    """
    notices = first.select(
        "alias",
        "nick_name",
        "milestone_date",
        F.lit(0).alias("_prio"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("row_index"),
    )
    backfill = supplement.join(roster, "alias", "left_semi").select(
        "alias", "nick_name", "milestone_date", F.lit(1).alias("_prio"), "file_name", "row_index"
    )
    picked = earliest_per_key(
        notices.unionByName(backfill),
        ["alias"],
        ["_prio", "milestone_date", "file_name", "row_index"],
        ["nick_name", "milestone_date", "_prio"],
    )
    source = F.when(F.col("_prio") == 0, "notice").otherwise("supplement")
    return picked.select("alias", "nick_name", "milestone_date", source.alias("source"))


def milestone_coverage(roster: DataFrame, first: DataFrame, supplement: DataFrame) -> DataFrame:
    """Reconcile the roster with the upgrade dates by key: short, equal or excess."""
    r = roster.select("alias", F.lit(True).alias("in_roster"))
    n = first.select("alias", F.lit(True).alias("has_notice"))
    s = supplement.select("alias").distinct().withColumn("in_supplement", F.lit(True))
    keyed = r.join(n, "alias", "full").join(s, "alias", "full")
    in_roster = F.coalesce("in_roster", F.lit(False))
    has_notice = F.coalesce("has_notice", F.lit(False))
    in_supp = F.coalesce("in_supplement", F.lit(False))
    counts = keyed.agg(
        F.count_if(in_roster).alias("roster_count"),
        F.count_if(in_roster & has_notice).alias("notice_count"),
        F.count_if(in_roster & ~has_notice & in_supp).alias("supplement_count"),
        F.count_if(in_roster & ~has_notice & ~in_supp).alias("missing_count"),
        F.count_if(~in_roster & in_supp).alias("extra_count"),
    )
    status = (
        F.when(F.col("missing_count") > 0, "short")
        .when(F.col("extra_count") > 0, "excess")
        .otherwise("equal")
    )
    return counts.withColumn("status", status)


def roster_gaps(roster: DataFrame, register: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roster aliases without a usable upgrade date, and whether any account carries them."""
    reg = register.select("alias", F.lit(True).alias("_registered"), "milestone_date")
    known = account_keys(accounts).select("alias").distinct().withColumn("in_accounts", F.lit(True))
    gaps = (
        roster.join(reg, "alias", "left")
        .filter(F.col("_registered").isNull() | F.col("milestone_date").isNull())
        .select(
            "alias",
            F.when(F.col("_registered").isNull(), "no_milestone").otherwise("no_date").alias("reason"),
        )
    )
    return gaps.join(known, "alias", "left").select(
        "alias", "reason", F.coalesce("in_accounts", F.lit(False)).alias("in_accounts")
    )


def supplement_overlap(first: DataFrame, supplement: DataFrame) -> DataFrame:
    """Aliases with both a notice and supplement rows: how far the two dates differ."""
    supp = supplement.groupBy("alias").agg(
        F.min("milestone_date").alias("supplement_date"),
        F.count(F.lit(1)).alias("supplement_rows"),
    )
    return first.join(supp, "alias").select(
        "alias",
        F.col("milestone_date").alias("notice_date"),
        "supplement_date",
        F.datediff("supplement_date", "milestone_date").cast("int").alias("days_apart"),
        "supplement_rows",
    )


def multiple_upgrade_notices(notifications: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with more than one upgrade notice, where the milestone choice matters."""
    per_account = (
        upgrade_notices(notifications)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("notice_count"),
            F.count_if(F.col("update_time").isNull()).alias("null_times"),
            F.min("update_time").alias("first_time"),
            F.max("update_time").alias("last_time"),
        )
        .filter(F.col("notice_count") >= 2)
    )
    keys = accounts.select("account_id", C.alias_key("alias").alias("alias"))
    return per_account.join(keys, "account_id", "left").select(
        "account_id", "alias", "notice_count", "null_times", "first_time", "last_time"
    )


def alias_case_conflicts(accounts: DataFrame) -> DataFrame:
    """Alias keys held by several accounts once case and surrounding space are ignored."""
    keyed = accounts.select("account_id", "alias", C.alias_key("alias").alias("key")).filter(
        F.col("key").isNotNull()
    )
    return (
        keyed.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sort_array(F.collect_list("account_id")).alias("account_ids"),
            F.sort_array(F.collect_set("alias")).alias("spellings"),
        )
        .filter(F.col("account_count") >= 2)
        .withColumnRenamed("key", "alias")
    )
