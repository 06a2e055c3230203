"""Column names, keys and constants for the county health data."""

# The fields of a portal record that the models use, in table order.
BUSINESS_COLUMNS = [
    "year",
    "stateabbr",
    "statedesc",
    "locationname",
    "locationid",
    "datasource",
    "category",
    "categoryid",
    "measure",
    "measureid",
    "short_question_text",
    "data_value_type",
    "datavaluetypeid",
    "data_value_unit",
    "data_value",
    "low_confidence_limit",
    "high_confidence_limit",
    "totalpopulation",
    "totalpop18plus",
    "data_value_footnote_symbol",
    "data_value_footnote",
]

PERCENTAGE_COLUMNS = ["data_value", "low_confidence_limit", "high_confidence_limit"]
POPULATION_COLUMNS = ["totalpopulation", "totalpop18plus"]
LOADED_AT = "_loaded_at"

NATURAL_KEY = ["locationid", "year", "measureid", "datavaluetypeid"]
ESTIMATE_KEY = ["locationid", "year", "measureid"]
NAME_VARIANT_KEY = ["locationid", "locationname", "stateabbr", "statedesc"]
SLICE_KEY = ["year", "measureid"]
SNAPSHOT_KEY = ["dataset_id", "stamp"]
PAGE_KEY = [*SNAPSHOT_KEY, "file_name"]

# The state code of the national summary rows.
NATIONAL_ABBR = "US"

# The accepted value types and measure categories.
AGE_ADJUSTED = "AgeAdjPrv"
CRUDE = "CrdPrv"
VALUE_TYPES = (AGE_ADJUSTED, CRUDE)
CATEGORIES = (
    "Disability",
    "Health Outcomes",
    "Health Risk Behaviors",
    "Health Status",
    "Health-Related Social Needs",
    "Prevention",
)
