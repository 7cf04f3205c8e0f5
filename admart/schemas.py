"""Fixed schemas of the raw reports, the control tables and the two facts.

Every reader applies one of these explicitly; nothing is inferred.  Column
order is the order of the raw tables, which is also the order of the columns
in an extract file (less ``create_timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(24, 6)
MEASURE = DecimalType(18, 2)
SUMMED_MEASURE = DecimalType(28, 2)


def _schema(spec: str) -> StructType:
    """Build a StructType from ``name type`` pairs, one per line."""
    types = {
        "date": DateType(), "bigint": LongType(), "string": StringType(),
        "boolean": BooleanType(), "ts": TimestampNTZType(),
        "decimal(18,2)": MEASURE, "int": IntegerType(),
    }
    fields = []
    for line in spec.strip().splitlines():
        name, kind = line.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Raw table names.
ACCOUNTS = "ad_accounts"
CATALOG = "report_catalog"
FIELDS = "report_fields"
CAMPAIGN = "campaign_performance_report"
ADGROUP = "adgroup_performance_report"
AD = "ad_performance_report"
BUDGET = "budget_performance_report"
KEYWORDS = "keywords_performance_report"
SEARCH = "search_query_performance_report"

RAW_REPORTS = (CAMPAIGN, ADGROUP, AD, BUDGET, KEYWORDS, SEARCH)

LOAD_TS = "create_timestamp"

SCHEMAS: dict[str, StructType] = {
    ACCOUNTS: _schema("""
        account_id string
        account_name string
        update_timestamp ts
    """),
    CATALOG: _schema("""
        report_name string
        where_clause string
        loading_data_offset string
        update_timestamp ts
    """),
    FIELDS: _schema("""
        report_name string
        position bigint
        attribute_name string
        field_name string
        field_type string
    """),
    CAMPAIGN: _schema("""
        day date
        customerid bigint
        campaignid bigint
        device string
        account string
        currency string
        campaign string
        campaignstate string
        advertisingchannel string
        bidstrategyid bigint
        bidstrategyname string
        bidstrategytype string
        budgetid bigint
        budget string
        trackingtemplate string
        labelids string
        labels string
        impressions bigint
        clicks bigint
        cost bigint
        create_timestamp ts
    """),
    ADGROUP: _schema("""
        day date
        customerid bigint
        campaignid bigint
        adgroupid bigint
        device string
        adgroup string
        adgroupstate string
        adgrouptype string
        defaultmaxcpc string
        maxcpm string
        maxcpv string
        trackingtemplate string
        labelids string
        labels string
        impressions bigint
        clicks bigint
        cost bigint
        create_timestamp ts
    """),
    AD: _schema("""
        day date
        customerid bigint
        campaignid bigint
        adgroupid bigint
        adid bigint
        device string
        adnetworktype string
        adtype string
        adstate string
        approvalstatus string
        autoappliedadsuggestion string
        businessname string
        devicepreference string
        finalurl string
        mobilefinalurl string
        displayurl string
        ad string
        headline1 string
        headline2 string
        description string
        descriptionline1 string
        descriptionline2 string
        longheadline string
        shortheadline string
        promotiontextresponsive string
        priceprefixresponsive string
        imageidresponsive string
        squareimageidresponsive string
        logosmultiassetresponsivedisplay string
        landscapelogoidresponsive string
        calltoactiontextresponsive string
        trackingtemplate string
        customparameter string
        path1 string
        path2 string
        callonlyadphonenumber string
        gmailadmarketingimageheadline string
        gmailadmarketingimagedescription string
        labelids string
        labels string
        cost bigint
        clicks bigint
        impressions bigint
        views bigint
        conversions decimal(18,2)
        totalconvvalue decimal(18,2)
        create_timestamp ts
    """),
    BUDGET: _schema("""
        day date
        customerid bigint
        budgetid bigint
        budgetname string
        amount bigint
        totalbudgetamount bigint
        deliverymethod string
        isbudgetexplicitlyshared string
        impressions bigint
        clicks bigint
        cost bigint
        create_timestamp ts
    """),
    KEYWORDS: _schema("""
        day date
        customerid bigint
        campaignid bigint
        adgroupid bigint
        keywordid bigint
        device string
        account string
        currency string
        campaign string
        campaignstate string
        bidstrategyid bigint
        bidstrategyname string
        bidstrategytype string
        adgroup string
        adgroupstate string
        keyword string
        keywordstate string
        approvalstatus string
        criterionservingstatus string
        maxcpc string
        maxcpm string
        matchtype string
        qualityscore bigint
        isnegative boolean
        labelids string
        labels string
        impressions bigint
        clicks bigint
        cost bigint
        conversions decimal(18,2)
        create_timestamp ts
    """),
    SEARCH: _schema("""
        day date
        customerid bigint
        campaignid bigint
        adgroupid bigint
        adid bigint
        keywordid bigint
        device string
        account string
        currency string
        campaign string
        campaignstate string
        adgroup string
        adgroupstate string
        searchterm string
        addedexcluded string
        matchtype string
        cost bigint
        clicks bigint
        impressions bigint
        views bigint
        conversions decimal(18,2)
        totalconvvalue decimal(18,2)
        create_timestamp ts
    """),
}


def extract_columns(report: str) -> list[str]:
    """Columns written to an extract file: the table's, less the load time."""
    return [f.name for f in SCHEMAS[report].fields if f.name != LOAD_TS]


KPI_COLUMNS = ["avg_cpc", "avg_cpm", "avg_cpv", "ctr", "cpa",
               "conversion_rate", "roi", "aov"]

# The 78 columns of the ad performance fact, in stored order (before the
# ``update_timestamp`` that the merge adds).
PERFORMANCE_COLUMNS = [
    "create_timestamp",
    "business_date", "account_id", "account_name", "currency", "campaign_id",
    "campaign_name", "campaign_status", "campaign_type", "bidding_strategy_id",
    "bidding_strategy_name", "bidding_strategy_type", "labels_id_campaign",
    "labels_campaign", "budget",
    "total_budget", "budget_name",
    "ad_group_id", "ad_group_name", "ad_group_status", "ad_group_type",
    "labels_id_ad_group", "labels_ad_group", "max_cpc_bid", "max_cpm_bid",
    "max_cpv_bid",
    "ad_id", "ad_type", "ad_status", "ad_approval_status", "is_automated_ad",
    "ad_business_name", "device_preference", "final_url", "mobile_final_url",
    "ad_display_url", "headline", "headline_part_1", "headline_part_2",
    "description", "description_part_1", "description_part_2",
    "long_headline", "promotion_text", "price_prefix", "image_id",
    "square_image_id", "logo_id", "landscape_logo_id", "call_to_action_text",
    "tracking_template",
    "custom_parameter", "path_1", "path_2", "phone_number", "short_headline",
    "image_headline", "image_description", "labels_ad_id", "labels_ad",
    "device",
    "cost", "clicks", "impressions", "views", "conversions",
    "total_conv_value",
    *KPI_COLUMNS,
    "atg_conversions", "atg_order_val", "snapshot_timestamp",
]

# The 54 columns of the search-term fact, in stored order.  "lablels" is the
# established column spelling of the warehouse table and is kept for it.
SEARCH_COLUMNS = [
    "create_timestamp",
    "business_date", "account_id", "account_name", "currency", "campaign_id",
    "campaign_name", "campaign_status",
    "campaign_type",
    "bidding_strategy_id", "bidding_strategy_name", "bidding_strategy_type",
    "ad_group_id", "ad_group_name", "ad_group_status",
    "ad_group_type",
    "ad_id", "ad_type", "ad_status", "ad_approval_status", "automated",
    "ad_business_name",
    "device",
    "keyword_id",
    "keyword_name", "keyword_status", "approval_status",
    "criterion_serving_status", "max_cpc_bid", "max_cpm_bid",
    "keywords_lablels_id", "keywords_lablels", "keyword_match_type",
    "search_term", "added_or_excluded", "search_term_match_type",
    "quality_score",
    "cost", "clicks", "impressions", "views", "conversions",
    "total_conv_value",
    *KPI_COLUMNS,
    "atg_conversions", "atg_order_val", "snapshot_timestamp",
]

PERFORMANCE_KEY = ["business_date", "account_id", "campaign_id",
                   "ad_group_id", "ad_id", "device"]
SEARCH_KEY = ["business_date", "account_id", "campaign_id", "ad_group_id",
              "keyword_id", "device", "search_term", "search_term_match_type",
              "ad_id"]

# Columns a merge restates on a matched fact row; everything else stays as
# first inserted (spend, traffic and attributes are frozen).
RESTATED_COLUMNS = ["conversions", "total_conv_value", "conversion_rate",
                    "roi", "aov", "snapshot_timestamp"]

# Published projections of the facts: the columns most reports read.
PERFORMANCE_VIEW = [
    "business_date", "account_id", "account_name", "currency", "campaign_id",
    "campaign_name", "campaign_status", "campaign_type", "budget",
    "total_budget", "budget_name", "ad_group_id", "ad_group_name",
    "ad_group_type", "max_cpc_bid", "max_cpm_bid", "max_cpv_bid", "ad_id",
    "ad_type", "ad_status", "final_url", "tracking_template", "device",
    "cost", "clicks", "impressions", "views", "conversions",
    "total_conv_value", *KPI_COLUMNS, "atg_conversions", "atg_order_val",
    "create_timestamp", "snapshot_timestamp",
]
SEARCH_VIEW = [
    "business_date", "account_id", "account_name", "campaign_id",
    "campaign_type", "bidding_strategy_name", "bidding_strategy_type",
    "ad_group_id", "ad_group_type", "ad_id", "ad_status", "device",
    "keyword_id", "keyword_name", "keyword_match_type", "max_cpc_bid",
    "quality_score", "search_term", "search_term_match_type",
    "added_or_excluded", "cost", "clicks", "impressions", "views",
    "conversions", "total_conv_value", *KPI_COLUMNS, "create_timestamp",
    "snapshot_timestamp",
]
