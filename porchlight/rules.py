"""Central definitions of the business rules and the names shared with the app."""

from collections.abc import Mapping

# The six attributes on which interest is scored. The location hierarchy is city > district > block > community.
TAGS = ("city", "district", "block", "community", "bedrooms", "price")

# Tag values that are treated as missing and earn no points.
BLANK_VALUES = ("", "0")

Points = Mapping[str, Mapping[str, int]]

# Points added per action to each tag of the associated listing, search or demand.
POINTS: Points = {
    "demand": {
        "city": 0,
        "district": 0,
        "block": 20,
        "community": 20,
        "bedrooms": 20,
        "price": 20,
    },
    "search": {
        "city": 0,
        "district": 0,
        "block": 10,
        "community": 10,
        "bedrooms": 10,
        "price": 10,
    },
    "view": {
        "city": 0,
        "district": 0,
        "block": 1,
        "community": 5,
        "bedrooms": 5,
        "price": 5,
    },
    "like": {
        "city": 0,
        "district": 0,
        "block": 5,
        "community": 5,
        "bedrooms": 5,
        "price": 5,
    },
    "visit": {
        "city": 0,
        "district": 0,
        "block": 50,
        "community": 50,
        "bedrooms": 50,
        "price": 50,
    },
    "link": {
        "city": 0,
        "district": 0,
        "block": 30,
        "community": 30,
        "bedrooms": 30,
        "price": 30,
    },
}

Rates = Mapping[str, float]

# Nightly decay rate for each tag and for needs, as a fraction of the current score.
DECAY_RATES: Rates = dict.fromkeys((*TAGS, "need"), 0.1)

# Lower bounds of price tiers 1 to 9, and the upper bound of tier 9 for profiles and for the listing index.
PRICE_TIER_LOWER_BOUNDS = (
    0,
    1_500_000,
    2_000_000,
    2_500_000,
    3_000_000,
    4_000_000,
    5_000_000,
    7_000_000,
    10_000_000,
)
PROFILE_PRICE_UPPER_BOUND = 1_000_000_000
INDEX_PRICE_UPPER_BOUND = 9_999_999_999

# Listing quality grades, best first, and the status code of a listing that is on sale.
GRADES = ("A", "B", "C", "D")
ON_SALE = 2

# Values of article.resource.
OWN_RESOURCE = 1
MARKETING_RESOURCE = 2

# Time zone that defines the app's day boundaries.
LOCAL_TIMEZONE = "+08:00"

# Zero-based positions of the access log's tab-separated fields.
LOG_FIELD_POSITIONS = {"log_time": 5, "host": 6, "request": 7, "token": 14, "agent": 15}

# Maps column names to their keys in the app's agent header.
AGENT_KEYS = {
    "city_id": "ccid",
    "located_city_id": "gcid",
    "app": "app",
    "app_version": "av",
    "platform": "p",
}

# URIs of the app's list search and its two detail pages; the capture group is the article id.
SEARCH_PREFIX = "/mobile/member/inventories/list?"
VIEW_PATTERN = r"\A/mobile/member/(?:inventories|inventory/detail)/[0-9]+/([0-9]+)\z"

# Mappings from tags to search query parameters, and from search form option codes to tag values.
SEARCH_PARAMETERS = {
    "city": "city_id",
    "district": "district_id",
    "block": "block_id",
    "community": "community_id",
    "bedrooms": "bedroom_id",
    "price": "price_id",
}
SEARCH_CODES = {
    "bedrooms": {str(rooms + 1): str(rooms) for rooms in range(1, 7)},
    "price": {str(tier + 1): str(tier) for tier in range(1, 10)},
}

# Default names of the cells that the app reads from the serving tables, as (family, qualifier).
LISTING_NEIGHBOURS_CELL = ("suggest", "inventorySuggest")
COMMUNITY_NEIGHBOURS_CELL = ("suggest", "communitySuggest")
USER_SUGGESTIONS_CELL = ("suggest", "userSuggest")
USER_NEIGHBOURS_CELL = ("relation", "userRelation")
SIMILAR_LISTINGS_CELL = ("inventorySuggestInventory", "inventoryIds")

# Cells of a stored profile, as (family, qualifier); a tag's qualifier is its name.
TAGS_FAMILY = "tags"
NEEDS_CELL = ("needs", "actionNeeds")
CITY_DEMANDS_CELL = ("dimension", "memberDemand")
LAST_DEMAND_CELL = ("dimension", "userDemand")
SEEN_CELLS = {
    "like": ("dimension", "likeInventorys"),
    "marketing_like": ("dimension", "likeMarketingInventorys"),
    "visit": ("dimension", "visitItemInventorys"),
    "link": ("dimension", "linkInventorys"),
}
SCORED_DAYS_CELLS = {
    "visit": ("modelState", "visitItemInventorysRecord"),
    "link": ("modelState", "linkInventorysRecord"),
}

# Delimiter for each source's listing id lists, and the snapshot columns that contain such lists.
LIST_SEPARATORS = {"like": ";", "marketing_like": ";", "visit": ",", "link": ","}
SNAPSHOT_COLUMNS = {"visit": "visit_item_invs_a", "link": "link_invs_a"}

# Maps saved demand columns to their JSON keys in a stored cell.
DEMAND_JSON_KEYS = {
    "city_id": "cityId",
    "district_id": "districtId",
    "block_id": "blockId",
    "bedrooms": "bedrooms",
    "lower_price": "lowerPrice",
    "upper_price": "upperPrice",
}
