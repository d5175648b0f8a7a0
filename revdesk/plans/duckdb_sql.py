"""Independent SQL statements of the jobs' results, for DuckDB.

Each constant is one SELECT over the desk's tables registered as views under
their own names.  They restate what a job returns in plain SQL, written without
the Spark plans, and the tests compare the two on real and odd data.  Shared
pieces (alias keys, cell access, date repair, the amount rule, the ledgers) are
built once below as SQL text.
"""

from __future__ import annotations

WS = r"'^[\s\x{3000}]+|[\s\x{3000}]+$'"


def key(x: str) -> str:
    """Alias key: surrounding white space removed, lower-cased, empty as NULL."""
    return f"nullif(lower(regexp_replace({x}, {WS}, '', 'g')), '')"


def cell(label: str) -> str:
    return f"cells[list_position(headers, '{label}')]"


def date_of(c: str) -> str:
    return (
        f"coalesce(CASE WHEN isfinite({c}.num) THEN DATE '1899-12-30' + CAST(floor({c}.num) AS INTEGER) END, "
        f"CAST({c}.ts AS DATE))"
    )


def text_date(c: str) -> str:
    return f"CASE WHEN {c}.num IS NULL AND {c}.ts IS NULL THEN {c}.text END"


def amount_of(c: str) -> str:
    s = rf"regexp_replace({c}.text, '[\s,\x{{3000}}]', '', 'g')"
    parsed = rf"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST({s} AS DECIMAL(38,10)) END"
    num = f"CASE WHEN NOT isnan({c}.num) THEN TRY_CAST({c}.num AS DECIMAL(38,10)) END"
    return f"TRY_CAST(round(coalesce({num}, {parsed}), 2) AS DECIMAL(18,2))"


def long_of(c: str) -> str:
    return f"TRY_CAST(trunc({c}.num) AS BIGINT)"


def money(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(18,2))"


def cents(x: str) -> str:
    return f"CAST({x} AS DECIMAL(20,0)) / 100"


# --- shared CTE bodies ----------------------------------------------------------

_DEAL_ROWS = f"""
  SELECT file_name, sheet_name, row_index, headers, cells,
         list_position(headers, '金额') AS p1,
         CASE WHEN list_position(headers, '发号日期') IS NOT NULL
              THEN {cell('发号日期')} ELSE {cell('日期')} END AS dc
  FROM deal_sheets WHERE sheet_index = 0 AND {cell('账号')} IS NOT NULL
"""

LEDGER = f"""
  SELECT file_name, row_index,
         {cell('账号')}.text AS nick_name,
         {key(cell('ID') + '.text')} AS alias,
         {date_of('dc')} AS biz_date,
         {text_date('dc')} AS date_text,
         {amount_of('cells[coalesce(p1 + list_position(list_slice(headers, p1 + 1, len(headers)), ' + "'金额'" + '), p1)]')} AS amount
  FROM ({_DEAL_ROWS}) d
"""

_ROSTER_ROWS = f"""
  SELECT file_name, sheet_name, row_index, {cell('类型')}.text AS label, {key(cell('ID') + '.text')} AS alias
  FROM roster_sheets WHERE contains(sheet_name, '.')
"""

_LABEL_BLOCKS = """
  SELECT file_name, sheet_name, label, min(row_index) AS first_row, count(*) AS row_count,
         coalesce(contains(label, '18'), false) AS candidate
  FROM roster_rows GROUP BY ALL
"""

ROSTER = f"""
  WITH roster_rows AS ({_ROSTER_ROWS}),
  blocks AS ({_LABEL_BLOCKS}),
  chosen AS (SELECT file_name, sheet_name, arg_max(label, first_row) AS label FROM blocks WHERE candidate GROUP BY ALL)
  SELECT DISTINCT r.alias FROM roster_rows r JOIN chosen c USING (file_name, sheet_name, label)
  WHERE r.alias IS NOT NULL
"""

ACCOUNT_KEYS = f"SELECT account_id, nick_name, {key('alias')} AS alias FROM accounts WHERE {key('alias')} IS NOT NULL"

FIRST = f"""
  SELECT alias, account_id, nick_name, update_time AS milestone_time, CAST(update_time AS DATE) AS milestone_date
  FROM (
    SELECT n.msg_id, n.update_time, a.*, row_number() OVER (
      PARTITION BY a.alias ORDER BY n.update_time ASC NULLS LAST, a.account_id, n.msg_id) AS rn
    FROM notifications n JOIN ({ACCOUNT_KEYS}) a USING (account_id)
    WHERE n.title = '服务号升级完成通知' AND n.account_id IS NOT NULL
      AND a.alias IN (SELECT alias FROM ({ROSTER}))
  ) WHERE rn = 1
"""

SUPPLEMENT = f"""
  SELECT file_name, row_index, {key(cell('ID') + '.text')} AS alias, {cell('账号')}.text AS nick_name,
         {date_of(cell('日期'))} AS milestone_date
  FROM supplement_sheets WHERE sheet_index = 0 AND {key(cell('ID') + '.text')} IS NOT NULL
"""

REGISTER = f"""
  SELECT alias, nick_name, milestone_date, 'notice' AS source FROM ({FIRST})
  UNION ALL
  SELECT alias, nick_name, milestone_date, 'supplement' FROM (
    SELECT s.*, row_number() OVER (PARTITION BY alias ORDER BY milestone_date ASC NULLS LAST, file_name, row_index) AS rn
    FROM ({SUPPLEMENT}) s
    WHERE alias IN (SELECT alias FROM ({ROSTER})) AND alias NOT IN (SELECT alias FROM ({FIRST}))
  ) WHERE rn = 1
"""


def eligible(as_of: str = "2019-03-10") -> str:
    return f"""
  SELECT l.nick_name, l.alias, l.biz_date, l.amount
  FROM ({LEDGER}) l JOIN ({REGISTER}) r ON l.alias = r.alias
  WHERE r.milestone_date IS NOT NULL AND l.biz_date BETWEEN r.milestone_date AND DATE '{as_of}'
"""


NOVEL = f"""
  SELECT file_name, sheet_name, row_index, file_name || sheet_name AS source_tag,
         {cell('昵称')}.text AS nick_name, {key(cell('ID') + '.text')} AS alias,
         {date_of(cell('日期'))} AS biz_date, {text_date(cell('日期'))} AS date_text,
         {amount_of('cells[ap]')} AS amount
  FROM (
    SELECT *, list_position(list_transform(headers, lambda h: contains(h, '充值')), true) AS ap
    FROM report_sheets
    WHERE contains(file_name, '回本') AND (contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号'))
  ) WHERE ap IS NOT NULL
"""

DISPATCH = f"""
  SELECT file_name, row_index, {date_of(cell('日期'))} AS biz_date, {text_date(cell('日期'))} AS date_text,
         {cell('渠道')}.text AS dispatch_channel, {cell('公众号')}.text AS nick_name,
         {long_of(cell('派单数'))} AS order_count, {amount_of(cell('当天充值（分成后）'))} AS amount
  FROM report_sheets WHERE contains(file_name, '派单') AND sheet_name = '明细表'
"""

_AD_FIGURES = f"""
  SELECT {cell('原始id')}.text AS account_id, {cell('昵称')}.text AS nick_name, {date_of(cell('日期'))} AS biz_date,
         {long_of(cell('新增用户'))} AS new_user, {long_of(cell('取关用户'))} AS cancel_user,
         {long_of(cell('总粉丝数'))} AS cumulate_user,
         {long_of(cell('底部广告阅读量'))} AS slot1_views, {long_of(cell('底部广告点击量'))} AS slot1_clicks,
         {amount_of(cell('底部广告收入'))} AS slot1_income,
         {long_of(cell('文中广告阅读量'))} AS slot4_views, {long_of(cell('文中广告点击量'))} AS slot4_clicks,
         {amount_of(cell('文中广告收入'))} AS slot4_income, {amount_of(cell('收入合计'))} AS total_income
"""
AD_HISTORY = f"""{_AD_FIGURES}
  FROM report_sheets
  WHERE sheet_index = 0 AND file_name = (SELECT min(file_name) FROM report_sheets WHERE contains(file_name, '流量'))
"""

# One row per account-day that has either slot; repeated rows count once.
SLOT_PAIRS = f"""
  WITH figures AS (
    SELECT DISTINCT account_id, ref_date AS biz_date, pos_type, view_count AS views, click_count AS clicks,
           CAST({cents('income')} AS DECIMAL(18,2)) AS income
    FROM ad_stats WHERE pos_type IN (1, 4)
  )
  SELECT DISTINCT account_id, biz_date, bottom.views AS slot1_views, bottom.clicks AS slot1_clicks, bottom.income AS slot1_income,
         inside.views AS slot4_views, inside.clicks AS slot4_clicks, inside.income AS slot4_income
  FROM (FROM figures WHERE pos_type = 1) bottom
  FULL JOIN (FROM figures WHERE pos_type = 4) inside USING (account_id, biz_date)
"""


def ad_income_sql(missing_as_zero: bool = False, roster: str = ROSTER) -> str:
    total = (
        "CAST(coalesce(p.slot1_income, 0) + coalesce(p.slot4_income, 0) AS DECIMAL(18,2))"
        if missing_as_zero
        else "CAST(p.slot1_income + p.slot4_income AS DECIMAL(18,2))"
    )
    return f"""
  SELECT f.account_id, a.nick_name, f.ref_date AS biz_date, f.new_user, f.cancel_user, f.cumulate_user,
         p.slot1_views, p.slot1_clicks, p.slot1_income, p.slot4_views, p.slot4_clicks, p.slot4_income,
         {total} AS total_income
  FROM follower_daily f
  JOIN ({ACCOUNT_KEYS}) a ON f.account_id = a.account_id AND a.alias IN (SELECT alias FROM ({roster}))
  LEFT JOIN ({SLOT_PAIRS}) p ON p.account_id = f.account_id AND p.biz_date = f.ref_date
  WHERE f.ref_date >= DATE '2018-09-01'
"""


AD_INCOME = ad_income_sql(False)
AD_INCOME_WITH_HISTORY = f"SELECT * FROM ({AD_HISTORY}) UNION ALL SELECT * FROM ({AD_INCOME})"

AD_LATEST = """
  SELECT account_id, ref_date, pos_type, view_count, click_count, income, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ref_date, pos_type
                                 ORDER BY fetched_at DESC, view_count DESC, click_count DESC, income DESC) AS rn
    FROM ad_stats WHERE pos_type IS NOT NULL) WHERE rn = 1
"""

FOLLOWER_LATEST = """
  SELECT account_id, ref_date, cumulate_user, new_user, cancel_user, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ref_date
                                 ORDER BY fetched_at DESC, cumulate_user DESC, new_user DESC, cancel_user DESC) AS rn
    FROM follower_daily) WHERE rn = 1
"""

SHEETS = """
  SELECT 'deals' AS folder, * FROM deal_sheets UNION ALL SELECT 'roster', * FROM roster_sheets
  UNION ALL SELECT 'report', * FROM report_sheets UNION ALL SELECT 'supplement', * FROM supplement_sheets
"""


def _report_lines(as_of_expr: str, month_rule: str) -> str:
    """Eight payback lines for the report dates in CTE ``dates(as_of)``."""
    return f"""
  ledger AS (
    SELECT 1 AS line_no, biz_date, amount FROM ({NOVEL})
    UNION ALL SELECT 2, biz_date, amount FROM ({NOVEL}) WHERE contains(source_tag, '一')
    UNION ALL SELECT 3, biz_date, amount FROM ({NOVEL}) WHERE contains(source_tag, '二')
    UNION ALL SELECT 4, biz_date, total_income FROM ({AD_INCOME_WITH_HISTORY})
    UNION ALL SELECT 7, biz_date, amount FROM ({DISPATCH})
  ),
  parts(line_no, line, part) AS (VALUES (1, 'novel', 1), (2, 'novel batch 1', 2), (3, 'novel batch 2', 3),
    (4, 'ads', 4), (5, 'not operating', NULL), (6, 'acquisition subtotal', 1), (6, 'acquisition subtotal', 4),
    (7, 'dispatch', 7), (8, 'grand total', 1), (8, 'grand total', 4), (8, 'grand total', 7)),
  cost_parts(line_no, part) AS (VALUES (1,1),(2,2),(3,3),(4,4),(5,5),(6,1),(6,4),(6,5),(7,7),(8,1),(8,4),(8,5),(8,7)),
  costs AS (SELECT cp.line_no, sum(c.cost) AS cost FROM cost_parts cp JOIN report_costs c ON c.line_no = cp.part GROUP BY 1),
  m AS (
    SELECT d.as_of, p.line_no, p.line,
      CASE WHEN p.line_no <> 5 THEN {money('l.amount')} END AS total,
      CASE WHEN p.line_no <> 5 THEN {money('CASE WHEN l.biz_date = d.as_of THEN l.amount END')} END AS day_income,
      CASE WHEN p.line_no <> 5 THEN {money(f'CASE WHEN {month_rule} THEN l.amount END')} END AS month_income
    FROM dates d CROSS JOIN parts p LEFT JOIN ledger l ON l.line_no = p.part
    GROUP BY d.as_of, p.line_no, p.line
  )
  SELECT CAST(m.as_of AS DATE) AS as_of, CAST(m.line_no AS INTEGER) AS line_no, m.line,
         CAST(c.cost AS DECIMAL(18,2)) AS cost, m.total, m.day_income, m.month_income,
         CAST(m.month_income AS DOUBLE) / dayofmonth(m.as_of) AS avg_day,
         CASE WHEN c.cost IS NULL OR c.cost = 0 THEN NULL
              ELSE CAST(coalesce(m.total, 0) AS DOUBLE) / CAST(c.cost AS DOUBLE) END AS payback
  FROM m LEFT JOIN costs c USING (line_no)
"""


PAYBACK_REPORT = (
    "WITH dates AS (SELECT DATE '2019-03-10' AS as_of),"
    + _report_lines("as_of", "month(l.biz_date) = month(d.as_of)")
)
PAYBACK_REPORT_MONTH_TO_DATE = (
    "WITH dates AS (SELECT DATE '2019-03-10' AS as_of),"
    + _report_lines("as_of", "l.biz_date BETWEEN date_trunc('month', d.as_of) AND d.as_of")
)
PAYBACK_REPORT_SERIES = (
    "WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2019-03-01', DATE '2019-03-31', INTERVAL 1 DAY)) AS DATE) AS as_of),"
    + _report_lines("as_of", "month(l.biz_date) = month(d.as_of)")
)

CHANNELS_ELIGIBLE = f"""
  SELECT 'novel' AS channel, biz_date, amount FROM ({NOVEL})
  UNION ALL SELECT 'ads', biz_date, total_income FROM ({AD_INCOME_WITH_HISTORY})
  UNION ALL SELECT 'dispatch', biz_date, amount FROM ({DISPATCH})
  UNION ALL SELECT 'commercial', biz_date, amount FROM ({eligible()})
"""

ACCOUNT_DAILY = f"""
  SELECT alias, biz_date,
    {money("CASE WHEN ch = 'novel' THEN amount END")} AS novel,
    {money("CASE WHEN ch = 'ads' THEN amount END")} AS ads,
    {money("CASE WHEN ch = 'commercial' THEN amount END")} AS commercial,
    CAST({money("CASE WHEN ch = 'novel' THEN amount END")} + {money("CASE WHEN ch = 'ads' THEN amount END")}
         + {money("CASE WHEN ch = 'commercial' THEN amount END")} AS DECIMAL(18,2)) AS total
  FROM (
    SELECT 'novel' AS ch, alias, biz_date, amount FROM ({NOVEL})
    UNION ALL SELECT 'ads', k.alias, h.biz_date, h.total_income
      FROM ({AD_INCOME_WITH_HISTORY}) h JOIN ({ACCOUNT_KEYS}) k ON h.account_id = k.account_id
    UNION ALL SELECT 'commercial', alias, biz_date, amount FROM ({eligible()})
  ) WHERE alias IS NOT NULL AND biz_date IS NOT NULL
  GROUP BY alias, biz_date
"""

AD_INCOME_DAILY = f"""
  SELECT ref_date AS biz_date, count(DISTINCT account_id) AS accounts,
         {money("CASE WHEN pos_type = 1 THEN " + cents('income') + " END")} AS slot1_income,
         {money("CASE WHEN pos_type = 4 THEN " + cents('income') + " END")} AS slot4_income,
         {money(cents('income'))} AS all_income
  FROM ({AD_LATEST}) GROUP BY ref_date
"""

UPGRADE_NOTICES = """
  SELECT account_id, min(update_time) AS first_time,
         coalesce(min(msg_id) FILTER (WHERE update_time = (SELECT min(update_time) FROM notifications x
                    WHERE x.account_id = n.account_id AND x.title = '服务号升级完成通知')), min(msg_id)) AS first_msg_id,
         count(*) AS notice_count
  FROM notifications n WHERE title = '服务号升级完成通知' AND account_id IS NOT NULL GROUP BY account_id
"""

SHEET_CATALOG = f"""
  WITH s AS (SELECT folder, file_name, sheet_name, count(*) AS row_count, min(sheet_index) AS sheet_index,
                    bool_or(len(list_filter(headers, lambda h: contains(h, '充值'))) > 0) AS topup
             FROM ({SHEETS}) GROUP BY ALL),
  h AS (SELECT min(file_name) AS f FROM report_sheets WHERE contains(file_name, '流量'))
  SELECT folder, file_name, sheet_name,
    CASE WHEN folder = 'deals' AND sheet_index = 0 THEN 'deals'
         WHEN folder = 'roster' AND contains(sheet_name, '.') THEN 'roster'
         WHEN folder = 'supplement' AND sheet_index = 0 THEN 'supplement'
         WHEN folder = 'report' AND contains(file_name, '回本') AND (contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号')) AND topup THEN 'novel'
         WHEN folder = 'report' AND contains(file_name, '派单') AND sheet_name = '明细表' THEN 'dispatch'
         WHEN folder = 'report' AND file_name = (SELECT f FROM h) AND sheet_index = 0 THEN 'ad_history'
         ELSE 'ignored' END AS role,
    row_count
  FROM s
"""

BREAK_EVEN = f"""
  WITH ledger AS (
    SELECT 1 AS base, biz_date, amount FROM ({NOVEL})
    UNION ALL SELECT 2, biz_date, amount FROM ({NOVEL}) WHERE contains(source_tag, '一')
    UNION ALL SELECT 3, biz_date, amount FROM ({NOVEL}) WHERE contains(source_tag, '二')
    UNION ALL SELECT 4, biz_date, total_income FROM ({AD_INCOME_WITH_HISTORY})
    UNION ALL SELECT 7, biz_date, amount FROM ({DISPATCH})
  ),
  parts(line_no, line, part) AS (VALUES (1, 'novel', 1), (2, 'novel batch 1', 2), (3, 'novel batch 2', 3),
    (4, 'ads', 4), (5, 'not operating', NULL), (6, 'acquisition subtotal', 1), (6, 'acquisition subtotal', 4),
    (7, 'dispatch', 7), (8, 'grand total', 1), (8, 'grand total', 4), (8, 'grand total', 7)),
  cost_parts(line_no, part) AS (VALUES (1,1),(2,2),(3,3),(4,4),(5,5),(6,1),(6,4),(6,5),(7,7),(8,1),(8,4),(8,5),(8,7)),
  costs AS (SELECT cp.line_no, sum(c.cost) AS cost FROM cost_parts cp JOIN report_costs c ON c.line_no = cp.part GROUP BY 1),
  lines AS (SELECT DISTINCT line_no, line FROM parts),
  dated AS (SELECT p.line_no, l.biz_date, l.amount FROM parts p JOIN ledger l ON l.base = p.part
            WHERE l.biz_date IS NOT NULL AND l.biz_date <= DATE '2019-03-31'),
  days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2019-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
  cum AS (SELECT ln.line_no, d.d, (SELECT coalesce(sum(amount), 0) FROM dated x WHERE x.line_no = ln.line_no AND x.biz_date <= d.d) AS rev
          FROM lines ln CROSS JOIN days d)
  SELECT CAST(ln.line_no AS INTEGER) AS line_no, ln.line, CAST(c.cost AS DECIMAL(18,2)) AS cost,
         CAST((SELECT coalesce(sum(amount), 0) FROM dated x WHERE x.line_no = ln.line_no) AS DECIMAL(18,2)) AS revenue_to_date,
         CASE WHEN ln.line_no = 5 OR c.cost IS NULL OR c.cost <= 0 THEN NULL
              ELSE (SELECT min(d) FROM cum WHERE cum.line_no = ln.line_no AND cum.rev >= c.cost) END AS break_even_date
  FROM lines ln LEFT JOIN costs c USING (line_no)
"""

# One statement per query, named <query>_SQL after the query whose result it restates.
COMMERCIAL_LEDGER_SQL = LEDGER
NOVEL_LEDGER_SQL = NOVEL
DISPATCH_LEDGER_SQL = DISPATCH
AD_HISTORY_SQL = AD_HISTORY
COHORT_ROSTER_SQL = ROSTER
COHORT_ROSTER_ALL_LABELS_SQL = f"""
      SELECT DISTINCT alias FROM ({_ROSTER_ROWS}) WHERE contains(label, '18') AND alias IS NOT NULL"""
ROSTER_LABEL_AUDIT_SQL = f"""
      WITH roster_rows AS ({_ROSTER_ROWS}), blocks AS ({_LABEL_BLOCKS}),
      chosen AS (SELECT file_name, sheet_name, arg_max(label, first_row) AS label FROM blocks WHERE candidate GROUP BY ALL)
      SELECT b.file_name, b.sheet_name, b.label, CAST(b.first_row AS INTEGER) AS first_row, b.row_count, b.candidate,
             c.label IS NOT NULL AS chosen
      FROM blocks b LEFT JOIN chosen c ON b.file_name = c.file_name AND b.sheet_name = c.sheet_name AND b.label = c.label"""
FIRST_MILESTONE_SQL = FIRST
MILESTONE_REGISTER_SQL = REGISTER
MILESTONE_COVERAGE_SQL = f"""
      SELECT roster_count, notice_count, supplement_count, missing_count, extra_count,
             CASE WHEN missing_count > 0 THEN 'short' WHEN extra_count > 0 THEN 'excess' ELSE 'equal' END AS status
      FROM (WITH r AS ({ROSTER}), f AS ({FIRST}), s AS (SELECT DISTINCT alias FROM ({SUPPLEMENT}))
      SELECT (SELECT count(*) FROM r) AS roster_count,
             (SELECT count(*) FROM r WHERE alias IN (SELECT alias FROM f)) AS notice_count,
             (SELECT count(*) FROM r WHERE alias NOT IN (SELECT alias FROM f) AND alias IN (SELECT alias FROM s)) AS supplement_count,
             (SELECT count(*) FROM r WHERE alias NOT IN (SELECT alias FROM f) AND alias NOT IN (SELECT alias FROM s)) AS missing_count,
             (SELECT count(*) FROM s WHERE alias NOT IN (SELECT alias FROM r)) AS extra_count,
             NULL AS _status)"""
ROSTER_GAPS_SQL = f"""
      WITH r AS ({ROSTER}), g AS ({REGISTER})
      SELECT r.alias, CASE WHEN g.alias IS NULL THEN 'no_milestone' ELSE 'no_date' END AS reason,
             r.alias IN (SELECT alias FROM ({ACCOUNT_KEYS})) AS in_accounts
      FROM r LEFT JOIN g USING (alias) WHERE g.alias IS NULL OR g.milestone_date IS NULL"""
SUPPLEMENT_OVERLAP_SQL = f"""
      SELECT f.alias, f.milestone_date AS notice_date, min(s.milestone_date) AS supplement_date,
             CAST(min(s.milestone_date) - f.milestone_date AS INTEGER) AS days_apart, count(*) AS supplement_rows
      FROM ({FIRST}) f JOIN ({SUPPLEMENT}) s USING (alias) GROUP BY f.alias, f.milestone_date"""
MULTIPLE_UPGRADE_NOTICES_SQL = f"""
      SELECT n.account_id, {key('a.alias')} AS alias, count(*) AS notice_count,
             count(*) FILTER (WHERE update_time IS NULL) AS null_times, min(update_time) AS first_time, max(update_time) AS last_time
      FROM notifications n LEFT JOIN accounts a USING (account_id)
      WHERE n.title = '服务号升级完成通知' AND n.account_id IS NOT NULL
      GROUP BY n.account_id, a.alias HAVING count(*) >= 2"""
ALIAS_CASE_CONFLICTS_SQL = f"""
      SELECT {key('alias')} AS alias, count(*) AS account_count, list_sort(list(account_id)) AS account_ids,
             list_sort(list(DISTINCT alias)) AS spellings
      FROM accounts WHERE {key('alias')} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
POST_MILESTONE_INCOME_SQL = eligible()
EXCLUDED_DEALS_SQL = f"""
      SELECT l.file_name, l.row_index, l.alias, l.biz_date, l.date_text, l.amount, r.milestone_date,
        CASE WHEN r.alias IS NULL OR r.milestone_date IS NULL THEN 'no_milestone'
             WHEN l.biz_date IS NULL THEN 'undated'
             WHEN l.biz_date < r.milestone_date THEN 'before_milestone'
             WHEN l.biz_date > DATE '2019-03-10' THEN 'after_as_of' END AS reason
      FROM ({LEDGER}) l LEFT JOIN ({REGISTER}) r ON l.alias = r.alias
      WHERE r.alias IS NULL OR r.milestone_date IS NULL OR l.biz_date IS NULL OR l.biz_date < r.milestone_date
         OR l.biz_date > DATE '2019-03-10'"""
COMMERCIAL_INCOME_MONTHLY_SQL = f"""
      SELECT alias, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*) AS deal_count, {money('amount')} AS amount
      FROM ({eligible()}) GROUP BY ALL"""
TOP_COMMERCIAL_ACCOUNTS_SQL = f"""
      SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, alias) AS INTEGER) AS rank, alias, total_amount
      FROM (SELECT alias, {money('amount')} AS total_amount FROM ({eligible()}) GROUP BY alias)
      ORDER BY total_amount DESC, alias LIMIT 10"""
COMMERCIAL_PERIOD_SUMMARY_SQL = f"""
      SELECT DATE '2019-03-10' AS as_of, {money('amount')} AS total,
             {money("CASE WHEN biz_date = DATE '2019-03-10' THEN amount END")} AS day_income,
             {money('CASE WHEN month(biz_date) = 3 THEN amount END')} AS month_income,
             CAST({money('CASE WHEN month(biz_date) = 3 THEN amount END')} AS DOUBLE) / 10 AS avg_day
      FROM ({eligible()})"""
PERIOD_SUMMARY_LENIENT_SQL = f"""
      SELECT {money('amount')} AS total, {money('CASE WHEN month(biz_date) = 3 THEN amount END')} AS month_income,
             CAST({money('CASE WHEN month(biz_date) = 3 THEN amount END')} AS DOUBLE) / 10 AS avg_day,
             {money("CASE WHEN biz_date = DATE '2019-03-10' THEN amount END")} AS day_income
      FROM ({LEDGER})"""
MILESTONE_COHORT_INCOME_SQL = f"""
      WITH r AS (SELECT alias, CAST(date_trunc('month', milestone_date) AS DATE) AS milestone_month
                 FROM ({REGISTER}) WHERE milestone_date IS NOT NULL),
      e AS ({eligible()})
      SELECT milestone_month, count(DISTINCT r.alias) AS accounts, count(e.alias) AS deals, {money('e.amount')} AS amount,
             CAST({money('e.amount')} AS DOUBLE) / count(DISTINCT r.alias) AS amount_per_account
      FROM r LEFT JOIN e USING (alias) GROUP BY milestone_month"""
DUPLICATE_DEALS_SQL = f"""
      SELECT nick_name, alias, biz_date, date_text, amount, count(*) AS copies, list_sort(list(DISTINCT file_name)) AS files
      FROM ({LEDGER}) GROUP BY ALL HAVING count(*) >= 2"""
AD_SLOT_PAIRS_SQL = SLOT_PAIRS
AD_INCOME_SQL = AD_INCOME
AD_INCOME_MISSING_AS_ZERO_SQL = ad_income_sql(True)
AD_INCOME_WITH_HISTORY_SQL = AD_INCOME_WITH_HISTORY
AD_HISTORY_OVERLAP_SQL = f"""
      WITH h AS (SELECT account_id, biz_date, count(*) AS history_rows, {money('total_income')} AS history_income
                 FROM ({AD_HISTORY}) WHERE account_id IS NOT NULL AND biz_date IS NOT NULL GROUP BY ALL),
      d AS (SELECT account_id, biz_date, count(*) AS database_rows, {money('total_income')} AS database_income
            FROM ({AD_INCOME}) GROUP BY ALL)
      SELECT account_id, biz_date, history_rows, history_income, database_rows, database_income
      FROM h JOIN d USING (account_id, biz_date)"""
AD_HISTORY_RECONCILIATION_SQL = f"""
      WITH h AS (SELECT account_id, biz_date, count(*) AS history_rows, {money('total_income')} AS history_income
                 FROM ({AD_HISTORY}) WHERE account_id IS NOT NULL AND biz_date IS NOT NULL GROUP BY ALL),
      d AS (SELECT account_id, ref_date AS biz_date, count(*) AS database_slots, {money(cents('income'))} AS database_income
            FROM ({AD_LATEST}) WHERE pos_type IN (1, 4) GROUP BY ALL)
      SELECT account_id, biz_date, history_rows, history_income, database_slots, database_income,
             CAST(history_income - database_income AS DECIMAL(18,2)) AS difference,
             CASE WHEN database_slots IS NULL THEN 'not_in_database'
                  WHEN history_income = database_income THEN 'match' ELSE 'differs' END AS status
      FROM h LEFT JOIN d USING (account_id, biz_date)"""
SINGLE_SLOT_DAYS_SQL = f"""
      SELECT account_id, biz_date, CASE WHEN slot1_income IS NULL THEN 1 ELSE 4 END AS missing_slot,
             coalesce(slot1_income, slot4_income) AS present_income
      FROM ({SLOT_PAIRS}) WHERE (slot1_income IS NULL) <> (slot4_income IS NULL)"""
AD_DAYS_WITHOUT_FOLLOWERS_SQL = f"""
      SELECT account_id, biz_date, slot1_income, slot4_income FROM ({SLOT_PAIRS}) p
      WHERE NOT EXISTS (SELECT 1 FROM follower_daily f WHERE f.account_id = p.account_id AND f.ref_date = p.biz_date)"""
ORPHAN_AD_STATS_SQL = """
      SELECT account_id, count(*) AS row_count, min(ref_date) AS first_date, max(ref_date) AS last_date,
             CAST(coalesce(sum(income), 0) AS BIGINT) AS income
      FROM ad_stats WHERE account_id NOT IN (SELECT account_id FROM accounts) GROUP BY account_id"""
AD_INCOME_MONTHLY_SQL = f"""
      SELECT account_id, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(DISTINCT biz_date) AS days,
             {money('slot1_income')} AS slot1_income, {money('slot4_income')} AS slot4_income, {money('total_income')} AS total_income
      FROM ({AD_INCOME}) GROUP BY ALL"""
AD_STATS_LATEST_SQL = AD_LATEST
FOLLOWER_DAILY_LATEST_SQL = FOLLOWER_LATEST
SLOT_PERFORMANCE_MONTHLY_SQL = f"""
      SELECT pos_type, CAST(date_trunc('month', ref_date) AS DATE) AS month, count(*) AS row_count,
             CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views, CAST(coalesce(sum(click_count), 0) AS BIGINT) AS clicks,
             {money(cents('income'))} AS income,
             CASE WHEN coalesce(sum(view_count), 0) <> 0 THEN CAST(coalesce(sum(click_count), 0) AS DOUBLE) / sum(view_count) END AS ctr
      FROM ({AD_LATEST}) GROUP BY ALL"""
TOP_AD_ACCOUNTS_SQL = f"""
      SELECT CAST(row_number() OVER (ORDER BY income DESC, account_id) AS INTEGER) AS rank, account_id, income
      FROM (SELECT account_id, {money(cents('income'))} AS income FROM ({AD_LATEST}) GROUP BY account_id)
      ORDER BY income DESC, account_id LIMIT 10"""
FOLLOWER_VALIDATION_SQL = """
      WITH g AS (SELECT account_id, ref_date, fetched_at, cumulate_user, new_user, cancel_user, count(*) AS copies
                 FROM follower_daily GROUP BY ALL),
      m AS (SELECT account_id, ref_date, max(fetched_at) AS newest FROM follower_daily GROUP BY ALL),
      r AS (
        SELECT g.*, unnest([
          CASE WHEN cumulate_user IS NULL OR new_user IS NULL OR cancel_user IS NULL THEN 'null_count' END,
          CASE WHEN cumulate_user < 0 OR new_user < 0 OR cancel_user < 0 THEN 'negative_count' END,
          CASE WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account' END,
          CASE WHEN copies > 1 THEN 'repeated' END,
          CASE WHEN m.newest > g.fetched_at THEN 'superseded' END]) AS reason
        FROM g JOIN m USING (account_id, ref_date))
      SELECT account_id, ref_date, fetched_at, cumulate_user, new_user, cancel_user, reason, copies FROM r WHERE reason IS NOT NULL"""
AD_STATS_VALIDATION_SQL = """
      WITH g AS (SELECT account_id, ref_date, pos_type, view_count, click_count, income, fetched_at, count(*) AS copies
                 FROM ad_stats GROUP BY ALL),
      m AS (SELECT account_id, ref_date, pos_type, max(fetched_at) AS newest FROM ad_stats WHERE pos_type IS NOT NULL GROUP BY ALL),
      r AS (
        SELECT g.*, unnest([
          CASE WHEN g.pos_type IS NULL THEN 'null_slot' END,
          CASE WHEN view_count IS NULL OR click_count IS NULL OR income IS NULL THEN 'null_measure' END,
          CASE WHEN click_count > view_count THEN 'clicks_over_views' END,
          CASE WHEN view_count < 0 OR click_count < 0 OR income < 0 THEN 'negative_measure' END,
          CASE WHEN g.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account' END,
          CASE WHEN copies > 1 THEN 'repeated' END,
          CASE WHEN m.newest > g.fetched_at THEN 'superseded' END]) AS reason
        FROM g LEFT JOIN m ON g.account_id = m.account_id AND g.ref_date = m.ref_date AND g.pos_type = m.pos_type)
      SELECT account_id, ref_date, pos_type, view_count, click_count, income, fetched_at, reason, copies FROM r
      WHERE reason IS NOT NULL"""
FOLLOWER_MONTHLY_SQL = f"""
      SELECT account_id, CAST(date_trunc('month', ref_date) AS DATE) AS month, count(*) AS days,
             CAST(coalesce(sum(new_user), 0) AS BIGINT) AS new_users, CAST(coalesce(sum(cancel_user), 0) AS BIGINT) AS cancelled,
             CAST(coalesce(sum(new_user), 0) - coalesce(sum(cancel_user), 0) AS BIGINT) AS net,
             arg_max(cumulate_user, ref_date) FILTER (WHERE cumulate_user IS NOT NULL) AS end_followers
      FROM ({FOLLOWER_LATEST}) GROUP BY ALL"""
REVENUE_PER_FOLLOWER_MONTHLY_SQL = f"""
      WITH i AS (SELECT account_id, CAST(date_trunc('month', ref_date) AS DATE) AS month, {money(cents('income'))} AS ad_income
                 FROM ({AD_LATEST}) GROUP BY ALL),
      f AS (SELECT account_id, CAST(date_trunc('month', ref_date) AS DATE) AS month, avg(cumulate_user) AS avg_followers
            FROM ({FOLLOWER_LATEST}) GROUP BY ALL)
      SELECT coalesce(i.account_id, f.account_id) AS account_id, coalesce(i.month, f.month) AS month,
             CAST(coalesce(i.ad_income, 0) AS DECIMAL(18,2)) AS ad_income, f.avg_followers,
             CASE WHEN f.avg_followers <> 0 THEN 1000 * CAST(coalesce(i.ad_income, 0) AS DOUBLE) / f.avg_followers END AS income_per_thousand
      FROM i FULL JOIN f ON i.account_id = f.account_id AND i.month = f.month"""
PAYBACK_REPORT_SQL = PAYBACK_REPORT
PAYBACK_REPORT_INCREMENTAL_SQL = PAYBACK_REPORT
PAYBACK_REPORT_MONTH_TO_DATE_SQL = PAYBACK_REPORT_MONTH_TO_DATE
PAYBACK_REPORT_SERIES_SQL = PAYBACK_REPORT_SERIES
CHANNEL_DAILY_REVENUE_SQL = f"""
      SELECT channel, biz_date, count(*) AS row_count, {money('amount')} AS revenue
      FROM ({CHANNELS_ELIGIBLE}) WHERE biz_date IS NOT NULL GROUP BY ALL"""
CHANNEL_MONTHLY_REVENUE_SQL = f"""
      SELECT channel, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*) AS row_count,
             count(DISTINCT biz_date) AS active_days, {money('amount')} AS revenue
      FROM ({CHANNELS_ELIGIBLE}) WHERE biz_date IS NOT NULL GROUP BY ALL"""
CHANNEL_ALL_TIME_REVENUE_SQL = f"""
      SELECT channel, count(*) AS row_count, {money('amount')} AS total,
             {money('CASE WHEN biz_date IS NULL THEN amount END')} AS undated_total, min(biz_date) AS first_date, max(biz_date) AS last_date
      FROM (
        SELECT 'novel' AS channel, biz_date, amount FROM ({NOVEL})
        UNION ALL SELECT 'ads', biz_date, total_income FROM ({AD_INCOME_WITH_HISTORY})
        UNION ALL SELECT 'dispatch', biz_date, amount FROM ({DISPATCH})
        UNION ALL SELECT 'commercial', biz_date, amount FROM ({LEDGER})
      ) GROUP BY channel"""
ACCOUNT_DAILY_REVENUE_SQL = ACCOUNT_DAILY
ACCOUNT_MONTHLY_REVENUE_SQL = f"""
      SELECT alias, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*) AS active_days,
             {money('novel')} AS novel, {money('ads')} AS ads, {money('commercial')} AS commercial, {money('total')} AS total
      FROM ({ACCOUNT_DAILY}) GROUP BY ALL"""
NOVEL_BATCH_DAILY_SQL = f"""
      SELECT biz_date, {money('amount')} AS novel,
             {money("CASE WHEN contains(source_tag, '一') THEN amount END")} AS batch1,
             {money("CASE WHEN contains(source_tag, '二') THEN amount END")} AS batch2
      FROM ({NOVEL}) WHERE biz_date IS NOT NULL GROUP BY biz_date"""
DISPATCH_BY_CHANNEL_MONTHLY_SQL = f"""
      SELECT dispatch_channel, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*) AS row_count,
             CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders, {money('amount')} AS amount
      FROM ({DISPATCH}) WHERE biz_date IS NOT NULL GROUP BY ALL"""
WORKBOOK_SCAN_SQL = f"""
      SELECT folder, file_name, sheet_name, row_index, CAST(i AS INTEGER) AS column_no,
        CASE WHEN i <= len(headers) THEN
          CASE WHEN len(list_filter(headers[1:i-1], lambda x: x = headers[i])) > 0
               THEN headers[i] || '.' || len(list_filter(headers[1:i-1], lambda x: x = headers[i]))
               ELSE headers[i] END END AS header,
        cells[i].num AS num, cells[i].ts AS ts, cells[i].text AS text
      FROM ({SHEETS}) s, range(1, len(cells) + 1) t(i)
      WHERE cells[i] IS NOT NULL"""
NORMALIZE_DATE_SQL = f"""
      SELECT folder, file_name, sheet_name, row_index,
        CASE WHEN dc IS NULL THEN 'blank' WHEN dc.num IS NOT NULL THEN 'serial' WHEN dc.ts IS NOT NULL THEN 'timestamp'
             WHEN dc.text IS NOT NULL THEN 'text' ELSE 'blank' END AS kind,
        {date_of('dc')} AS biz_date, {text_date('dc')} AS date_text
      FROM (SELECT *, CASE WHEN list_position(headers, '发号日期') IS NOT NULL THEN {cell('发号日期')} ELSE {cell('日期')} END AS dc
            FROM ({SHEETS}) WHERE list_contains(headers, '发号日期') OR list_contains(headers, '日期'))"""
DEAL_SHEET_LAYOUTS_SQL = """
      SELECT file_name, min(sheet_name) AS sheet_name, CAST(len(min(headers)) AS INTEGER) AS column_count,
        CASE WHEN len(list_filter(min(headers), lambda h: h = '金额')) >= 2 THEN 'two_amounts'
             WHEN len(min(headers)) > 6 THEN 'wide' ELSE 'narrow' END AS layout,
        CASE WHEN list_contains(min(headers), '发号日期') THEN '发号日期' WHEN list_contains(min(headers), '日期') THEN '日期' END AS date_header,
        list_filter(['账号', 'ID', '金额', 'date'], lambda x: CASE WHEN x = 'date' THEN NOT (list_contains(min(headers), '发号日期') OR list_contains(min(headers), '日期'))
                                                      ELSE NOT list_contains(min(headers), x) END) AS missing,
        count(*) AS row_count, count(*) FILTER (WHERE cells[list_position(headers, '账号')] IS NULL) AS blank_name_rows
      FROM deal_sheets WHERE sheet_index = 0 GROUP BY file_name"""
SHEET_CATALOG_SQL = SHEET_CATALOG
BREAK_EVEN_DATES_SQL = BREAK_EVEN
AD_STATS_LATEST_STREAM_SQL = AD_LATEST
FOLLOWER_DAILY_LATEST_STREAM_SQL = FOLLOWER_LATEST
AD_INCOME_DAILY_STREAM_SQL = AD_INCOME_DAILY
UPGRADE_NOTICE_STREAM_SQL = UPGRADE_NOTICES
INCREMENTAL_STATS_EXTRACT_SQL = """
      SELECT 'follower_daily' AS source, ref_date, count(*) AS row_count FROM follower_daily GROUP BY ref_date
      UNION ALL SELECT 'ad_stats', ref_date, count(*) FROM ad_stats GROUP BY ref_date"""
DAILY_REPORT_RUN_SQL = f"""
      SELECT 'milestones' AS output, DATE '2019-03-10' AS as_of, (SELECT count(*) FROM ({REGISTER})) AS row_count
      UNION ALL SELECT 'eligible_deals', DATE '2019-03-10', (SELECT count(*) FROM ({eligible()}))
      UNION ALL SELECT 'payback_report', DATE '2019-03-10', 8"""
WORKBOOK_INGEST_STREAM_SQL = WORKBOOK_SCAN_SQL
NOVEL_RUNNING_TOTALS_SQL = f"""
      WITH misread AS (
        SELECT file_name, sheet_name, {amount_of('cells[list_position(headers, tops[1])]')} AS reported,
               {amount_of("cells[list_position(headers, list_filter(tops, lambda h: NOT contains(h, '累计'))[1])]")} AS daily
        FROM (SELECT *, list_filter(headers, lambda h: contains(h, '充值')) AS tops FROM report_sheets
              WHERE contains(file_name, '回本') AND (contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号')))
        WHERE contains(tops[1], '累计'))
      SELECT file_name, sheet_name, count(*) AS row_count, {money('reported')} AS reported, CAST(sum(daily) AS DECIMAL(18,2)) AS daily,
             CAST({money('reported')} - sum(daily) AS DECIMAL(18,2)) AS overstated
      FROM misread GROUP BY ALL"""
DEAL_PRICE_PER_FOLLOWER_SQL = f"""
      WITH ledger AS ({LEDGER}),
      counts AS (SELECT k.alias, f.ref_date, max(f.cumulate_user) AS followers
                 FROM ({FOLLOWER_LATEST}) f JOIN ({ACCOUNT_KEYS}) k USING (account_id) WHERE f.cumulate_user IS NOT NULL GROUP BY ALL)
      SELECT l.file_name, l.row_index, l.alias, {cell('广告主')}.text AS advertiser, l.biz_date, l.amount, c.ref_date AS followers_date, c.followers,
             CAST(1000 * l.amount AS DOUBLE) / nullif(c.followers, 0) AS price_per_thousand
      FROM ledger l JOIN (FROM deal_sheets WHERE sheet_index = 0) d ON d.file_name = l.file_name AND d.row_index = l.row_index
      ASOF LEFT JOIN counts c ON c.alias = l.alias AND c.ref_date <= l.biz_date"""
AD_INCOME_WITH_HISTORY_DEDUP_SQL = f"""
      WITH income AS ({AD_INCOME}),
      kept_by_hand AS ({AD_HISTORY} UNION ALL {_AD_FIGURES} FROM ad_history_sheets WHERE sheet_index = 0)
      SELECT 'database' AS source, * FROM income
      UNION ALL SELECT 'spreadsheet', * FROM kept_by_hand h WHERE NOT EXISTS (
        FROM income i WHERE i.account_id = h.account_id AND i.biz_date = h.biz_date AND i.total_income IS NOT NULL)"""
UPGRADE_EFFECT_SQL = f"""
      WITH upgrades AS (SELECT account_id, CAST(min(update_time) AS DATE) AS upgraded_on FROM notifications
                        WHERE title = '服务号升级完成通知' AND update_time IS NOT NULL AND account_id IS NOT NULL GROUP BY 1),
      ads AS (SELECT u.account_id, {money(f"CASE WHEN ref_date < upgraded_on THEN {cents('income')} END")} AS income_before,
                     {money(f"CASE WHEN ref_date > upgraded_on THEN {cents('income')} END")} AS income_after
              FROM upgrades u JOIN ({AD_LATEST}) a USING (account_id) WHERE abs(ref_date - upgraded_on) <= 28 GROUP BY 1),
      followers AS (SELECT u.account_id, count(*) FILTER (ref_date < upgraded_on) AS days_before, count(*) FILTER (ref_date > upgraded_on) AS days_after,
                     sum(new_user - cancel_user) FILTER (ref_date < upgraded_on) AS growth_before,
                     sum(new_user - cancel_user) FILTER (ref_date > upgraded_on) AS growth_after
              FROM upgrades u JOIN ({FOLLOWER_LATEST}) f USING (account_id) WHERE abs(ref_date - upgraded_on) <= 28 GROUP BY 1)
      SELECT account_id, upgraded_on, coalesce(days_before, 0) AS days_before, coalesce(days_after, 0) AS days_after,
             coalesce(income_before, 0) AS income_before, coalesce(income_after, 0) AS income_after,
             CAST(coalesce(growth_before, 0) AS BIGINT) AS growth_before, CAST(coalesce(growth_after, 0) AS BIGINT) AS growth_after
      FROM upgrades LEFT JOIN ads USING (account_id) LEFT JOIN followers USING (account_id)"""


def name_key(x: str) -> str:
    """Display name without white space or case, empty as NULL."""
    return rf"nullif(lower(regexp_replace({x}, '[\s\x{{3000}}]', '', 'g')), '')"


REVENUE_FACTS_SQL = f"""
      WITH sheet_rows AS (
        SELECT 'novel' AS channel, file_name, row_index, nick_name, alias, biz_date, amount FROM ({NOVEL})
        UNION ALL SELECT 'dispatch', file_name, row_index, nick_name, NULL, biz_date, amount FROM ({DISPATCH})
        UNION ALL SELECT 'commercial', file_name, row_index, nick_name, alias, biz_date, amount FROM ({LEDGER})),
      aliases AS (SELECT {key('alias')} AS k, list(account_id) AS ids FROM accounts GROUP BY 1),
      names AS (SELECT {name_key('nick_name')} AS k, list(account_id) AS ids FROM accounts GROUP BY 1),
      found AS (SELECT s.*, a.ids AS a, coalesce(a.ids, n.ids, []) AS ids
                FROM sheet_rows s LEFT JOIN aliases a ON a.k = s.alias LEFT JOIN names n ON n.k = {name_key('s.nick_name')})
      SELECT channel, file_name, row_index, CASE WHEN len(ids) = 1 THEN ids[1] END AS account_id,
             CASE len(ids) WHEN 0 THEN 'none' WHEN 1 THEN CASE WHEN a IS NULL THEN 'name' ELSE 'alias' END ELSE 'ambiguous' END AS matched_by,
             nick_name, biz_date, amount FROM found
      UNION ALL SELECT 'ads', NULL, NULL, account_id, CASE WHEN account_id IS NULL THEN 'none' ELSE 'id' END, nick_name, biz_date, total_income
      FROM ({AD_INCOME_WITH_HISTORY})"""
_LISTINGS = f"SELECT DISTINCT label, alias FROM ({_ROSTER_ROWS}) WHERE label IS NOT NULL"
ACCOUNT_PAYBACK_BY_COHORT_SQL = f"""
      WITH listings AS ({_LISTINGS}),
      income AS (
        SELECT alias, amount AS novel, NULL AS ads FROM ({NOVEL})
        UNION ALL SELECT k.alias, NULL, h.total_income
        FROM (({AD_HISTORY}) UNION ALL ({ad_income_sql(roster=_LISTINGS)})) h JOIN ({ACCOUNT_KEYS}) k USING (account_id)),
      labels AS (SELECT label FROM listings UNION SELECT label FROM cohort_costs WHERE label IS NOT NULL),
      sums AS (
        SELECT label, (SELECT count(alias) FROM listings x WHERE x.label = l.label) AS aliases,
               (SELECT {money('novel')} FROM income i JOIN listings x USING (alias) WHERE x.label = l.label) AS novel,
               (SELECT {money('ads')} FROM income i JOIN listings x USING (alias) WHERE x.label = l.label) AS ads,
               (SELECT CAST(sum(cost) AS DECIMAL(18,2)) FROM cohort_costs c WHERE c.label = l.label) AS cost
        FROM labels l)
      SELECT label, aliases, novel, ads, novel + ads AS total, cost, CAST(novel + ads AS DOUBLE) / nullif(CAST(cost AS DOUBLE), 0) AS payback FROM sums"""
_ALIAS_KEYS = f"SELECT DISTINCT alias AS k FROM ({ACCOUNT_KEYS})"
PAYMENT_ACCOUNT_LINKS_SQL = f"""
      WITH handles AS (SELECT DISTINCT {key('handle')} AS h FROM deal_payments WHERE {key('handle')} IS NOT NULL),
      pairs AS (SELECT h, k, levenshtein(h, k) AS d FROM handles, ({_ALIAS_KEYS})),
      near AS (SELECT h, min(d) AS d, arg_min(k, d) AS k FROM pairs WHERE d <= 2 GROUP BY h),
      ties AS (SELECT n.h, count(*) AS n FROM near n JOIN pairs p ON p.h = n.h AND p.d = n.d GROUP BY n.h)
      SELECT payment_id, amount, CASE WHEN d IS NULL THEN 'none' WHEN d = 0 THEN 'exact' WHEN n > 1 THEN 'ambiguous' ELSE 'similar' END AS matched_by,
             CASE WHEN n = 1 THEN k END AS alias, CAST(d AS INTEGER) AS distance
      FROM deal_payments LEFT JOIN near ON near.h = {key('handle')} LEFT JOIN ties USING (h)"""
DEAL_RECEIVABLES_SQL = f"""
      WITH deals AS (SELECT *, sum(amount) OVER (PARTITION BY alias ORDER BY biz_date, encode(file_name), row_index ROWS UNBOUNDED PRECEDING) AS due
                     FROM ({LEDGER}) WHERE alias IS NOT NULL AND amount > 0 AND biz_date <= DATE '2019-03-10'),
      paid AS (SELECT l.alias, greatest(coalesce(sum(l.amount), 0), 0) AS paid
               FROM ({PAYMENT_ACCOUNT_LINKS_SQL}) l JOIN deal_payments p USING (payment_id) WHERE p.paid_on <= DATE '2019-03-10' GROUP BY l.alias)
      SELECT file_name, row_index, alias, biz_date, amount, CAST(least(amount, due - coalesce(paid, 0)) AS DECIMAL(18,2)) AS open_amount,
             CAST(DATE '2019-03-10' - biz_date AS INTEGER) AS days_open
      FROM deals LEFT JOIN paid USING (alias) WHERE due > coalesce(paid, 0)"""
ACCOUNT_SUCCESSION_SQL = f"""
      WITH RECURSIVE links AS (
        SELECT old_account_id AS a, new_account_id AS b FROM account_migrations WHERE old_account_id IS NOT NULL AND new_account_id IS NOT NULL
        UNION SELECT new_account_id, old_account_id FROM account_migrations WHERE old_account_id IS NOT NULL AND new_account_id IS NOT NULL
        UNION SELECT x.account_id, y.account_id FROM ({ACCOUNT_KEYS}) x JOIN ({ACCOUNT_KEYS}) y USING (alias)),
      ids AS (SELECT account_id FROM accounts UNION SELECT old_account_id FROM account_migrations UNION SELECT new_account_id FROM account_migrations),
      reach AS (SELECT account_id AS id, account_id AS other FROM ids WHERE account_id IS NOT NULL
                UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
      members AS (SELECT id AS account_id, min(other) AS group_id FROM reach GROUP BY id),
      upgrades AS (SELECT account_id, min(update_time) AS t FROM notifications WHERE title = '服务号升级完成通知' GROUP BY 1),
      income AS (SELECT account_id, sum({cents('income')}) AS income FROM ({AD_LATEST}) GROUP BY 1),
      groups AS (SELECT group_id, count(*) AS accounts, CAST(min(t) AS DATE) AS upgraded_on, {money('income')} AS ad_income
                 FROM members LEFT JOIN upgrades USING (account_id) LEFT JOIN income USING (account_id) GROUP BY 1)
      SELECT account_id, group_id, accounts, upgraded_on, ad_income FROM members JOIN groups USING (group_id)"""
STATISTICS_GAPS_SQL = f"""
      WITH stats AS (SELECT account_id, ref_date FROM follower_daily UNION SELECT account_id, ref_date FROM ad_stats),
      calendar AS (SELECT account_id, CAST(unnest(generate_series(min(ref_date), max(ref_date), INTERVAL 1 DAY)) AS DATE) AS d FROM stats GROUP BY 1),
      missing AS (SELECT c.*, d - CAST(row_number() OVER (PARTITION BY account_id ORDER BY d) AS INTEGER) AS run
                  FROM calendar c WHERE NOT EXISTS (FROM follower_daily f WHERE f.account_id = c.account_id AND f.ref_date = c.d)),
      income AS (SELECT account_id, ref_date AS d, sum({cents('income')}) AS income FROM ({AD_LATEST}) WHERE pos_type IN (1, 4) GROUP BY ALL)
      SELECT account_id, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS days, {money('income')} AS lost_income
      FROM missing LEFT JOIN income USING (account_id, d) GROUP BY account_id, run"""
COHORT_PAYBACK_TIMES_SQL = f"""
      WITH listings AS (SELECT * FROM ({_LISTINGS}) WHERE alias IS NOT NULL),
      costs AS (SELECT label, sum(cost) AS cost FROM cohort_costs GROUP BY 1 HAVING sum(cost) > 0),
      shares AS (SELECT label, cost, count(*) AS n FROM listings JOIN costs USING (label) GROUP BY ALL),
      income AS (
        SELECT alias, biz_date, amount FROM ({NOVEL})
        UNION ALL SELECT k.alias, h.biz_date, h.total_income
        FROM (({AD_HISTORY}) UNION ALL ({ad_income_sql(roster=_LISTINGS)})) h JOIN ({ACCOUNT_KEYS}) k USING (account_id)),
      dated AS (SELECT alias, biz_date, sum(sum(amount)) OVER (PARTITION BY alias ORDER BY biz_date) AS earned
                FROM income WHERE amount IS NOT NULL AND biz_date <= DATE '2019-03-31' GROUP BY alias, biz_date),
      ends AS (SELECT label, alias, min(biz_date) AS a, min(biz_date) FILTER (earned * n >= cost) AS b
               FROM listings JOIN shares USING (label) JOIN dated USING (alias) GROUP BY ALL),
      times AS (SELECT label, coalesce(b, DATE '2019-03-31') - a AS days, b IS NOT NULL AS paid FROM ends),
      steps AS (SELECT DISTINCT label, days, (SELECT count(*) FROM times x WHERE x.label = t.label AND x.days >= t.days) AS at_risk,
                       (SELECT count(*) FROM times x WHERE x.label = t.label AND x.days = t.days AND x.paid) AS paid_back FROM times t WHERE paid)
      SELECT label, CAST(days AS INTEGER) AS days, at_risk, paid_back, product(1 - paid_back / at_risk) OVER (PARTITION BY label ORDER BY days) AS open_share
      FROM steps"""
PAYBACK_REPORT_AS_KNOWN_SQL = f"""
      WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2019-03-01', DATE '2019-03-31', INTERVAL 1 DAY)) AS DATE) AS as_of),
      members AS (SELECT account_id FROM ({ACCOUNT_KEYS}) WHERE alias IN ({ROSTER})),
      followers AS (SELECT account_id, ref_date, fetched_at FROM follower_daily JOIN members USING (account_id) WHERE ref_date >= DATE '2018-09-01'),
      figures AS (SELECT account_id, ref_date, pos_type, view_count, click_count, income, min(fetched_at) AS fetched_at FROM ad_stats GROUP BY ALL),
      ads AS (SELECT f.ref_date AS biz_date, (b.income + i.income) / CAST(100 AS DECIMAL(3,0)) AS amount, greatest(f.fetched_at, b.fetched_at, i.fetched_at) AS loaded
              FROM followers f JOIN figures b ON b.account_id = f.account_id AND b.ref_date = f.ref_date AND b.pos_type = 1
              JOIN figures i ON i.account_id = f.account_id AND i.ref_date = f.ref_date AND i.pos_type = 4),
      ledger AS (
        SELECT 1 AS part, biz_date, amount, NULL AS loaded FROM ({NOVEL})
        UNION ALL SELECT 2, biz_date, amount, NULL FROM ({NOVEL}) WHERE contains(source_tag, '一')
        UNION ALL SELECT 3, biz_date, amount, NULL FROM ({NOVEL}) WHERE contains(source_tag, '二')
        UNION ALL SELECT 4, biz_date, total_income, NULL FROM ({AD_HISTORY})
        UNION ALL SELECT 4, * FROM ads
        UNION ALL SELECT 7, biz_date, amount, NULL FROM ({DISPATCH})),
      daily AS (SELECT part, biz_date, CAST(loaded AS DATE) AS loaded, sum(amount) AS amount FROM ledger GROUP BY ALL),
      names(part, line) AS (VALUES (1, 'novel'), (2, 'novel batch 1'), (3, 'novel batch 2'), (4, 'ads'), (5, 'not operating'), (7, 'dispatch')),
      one AS (
        SELECT as_of, part, line,
          (SELECT coalesce(sum(cost), 0) FROM cost_bookings c WHERE c.line = n.line AND c.booked_on <= as_of) AS cost,
          coalesce(sum(amount) FILTER (loaded IS NULL OR loaded < as_of + 2), 0) AS total,
          coalesce(sum(amount) FILTER ((loaded IS NULL OR loaded < as_of + 2) AND biz_date = as_of), 0) AS day_income,
          coalesce(sum(amount) FILTER ((loaded IS NULL OR loaded < as_of + 2) AND month(biz_date) = 3), 0) AS month_income,
          coalesce(sum(amount) FILTER (loaded IS NULL OR biz_date <= as_of), 0) AS total_now
        FROM dates CROSS JOIN names n LEFT JOIN daily USING (part) GROUP BY ALL),
      lines AS (
        SELECT as_of, part AS line_no, line, cost, total, day_income, month_income, total_now FROM one WHERE part <> 5
        UNION ALL SELECT as_of, 5, line, cost, NULL, NULL, NULL, NULL FROM one WHERE part = 5
        UNION ALL SELECT as_of, 6, 'acquisition subtotal', sum(cost), sum(total), sum(day_income), sum(month_income), sum(total_now) FROM one WHERE part IN (1, 4, 5) GROUP BY as_of
        UNION ALL SELECT as_of, 8, 'grand total', sum(cost), sum(total), sum(day_income), sum(month_income), sum(total_now) FROM one WHERE part IN (1, 4, 5, 7) GROUP BY as_of)
      SELECT as_of, line_no, line, CAST(cost AS DECIMAL(18,2)) AS cost, total, day_income, month_income, CAST(month_income AS DOUBLE) / dayofmonth(as_of) AS avg_day,
             CAST(coalesce(total, 0) AS DOUBLE) / nullif(CAST(cost AS DOUBLE), 0) AS payback, total_now, total_now - total AS restated FROM lines"""
