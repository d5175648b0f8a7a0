"""Source labels of the desk's spreadsheets and notices.

The workbooks and the platform's notices are written in Chinese.  These are the
exact header labels, file-name markers and titles the jobs look for; code uses
the English names on the left.  They are configuration, not logic.
"""

# Header labels of the commercial deal workbooks: display name, alias,
# publication date, date, amount (appears twice in wide layouts: gross then net),
# advertiser.
ACCOUNT_NAME = "账号"
ALIAS = "ID"
PUBLISH_DATE = "发号日期"
DATE = "日期"
AMOUNT = "金额"
ADVERTISER = "广告主"

# Roster workbooks: cohort label column; marker of the 2018 cohort.
COHORT_LABEL = "类型"
COHORT_MARKER = "18"

# Novel top-up workbooks (daily report folder): file-name marker, sheet-name
# markers, the marker of an amount header, the marker of a running total, the
# display-name header, and the batch markers (first and second acquisition batch).
NOVEL_FILE_MARKER = "回本"
NOVEL_SHEET_MARKERS = ("充值", "绑定平台服务号")
TOPUP_MARKER = "充值"
RUNNING_TOTAL_MARKER = "累计"
NICK_NAME = "昵称"
BATCH1_MARKER = "一"
BATCH2_MARKER = "二"

# Dispatch workbooks: file-name marker, detail sheet, and its headers: channel,
# account name, dispatched orders, income after revenue share (full-width brackets).
DISPATCH_FILE_MARKER = "派单"
DISPATCH_SHEET = "明细表"
DISPATCH_CHANNEL = "渠道"
DISPATCH_ACCOUNT = "公众号"
DISPATCH_ORDERS = "派单数"
DISPATCH_AMOUNT = "当天充值（分成后）"

# Older ad-income history workbooks: file-name marker and the 13 headers in
# sheet order: internal id, name, date, new followers, cancelled followers,
# total followers, bottom-slot views, clicks, income, in-article views, clicks,
# income, total income.
AD_HISTORY_FILE_MARKER = "流量"
AD_HISTORY_HEADERS = {
    "account_id": "原始id",
    "nick_name": "昵称",
    "biz_date": "日期",
    "new_user": "新增用户",
    "cancel_user": "取关用户",
    "cumulate_user": "总粉丝数",
    "slot1_views": "底部广告阅读量",
    "slot1_clicks": "底部广告点击量",
    "slot1_income": "底部广告收入",
    "slot4_views": "文中广告阅读量",
    "slot4_clicks": "文中广告点击量",
    "slot4_income": "文中广告收入",
    "total_income": "收入合计",
}

# Title of the platform notice announcing an upgrade to a service account.
UPGRADE_TITLE = "服务号升级完成通知"

# Ad slots: bottom of article and inside article.
SLOT_BOTTOM = 1
SLOT_IN_ARTICLE = 4
