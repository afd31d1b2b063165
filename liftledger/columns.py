"""Column names and keys shared across the library."""

USER = "user_pseudo_id"
EXPERIMENT = "experiment_number"
ARM = "experiment_group"
DAY = "event_date"
ACQUISITION_DATE = "acquisition_date"
EVENT_NAME = "new_event_name"
RECEIVED_AT = "received_at"
VALUE = "value"
# Days since a member's acquisition, and a cohort's index within its experiment.
AGE_DAY = "age_day"
COHORT_INDEX = "cohort_index"
REVENUE_TOTAL_COLS = ["total_ad_revenue", "total_iap_revenue", "total_revenue"]

# Identifies one arm of an experiment.
VARIANT_KEYS = [EXPERIMENT, ARM]
# Identifies a cohort: the users who joined an experiment on the same day.
COHORT_KEYS = [EXPERIMENT, ACQUISITION_DATE]
# Identifies a cohort member. A user who reinstalls counts as a new member.
MEMBER_KEYS = [EXPERIMENT, ACQUISITION_DATE, USER, ARM]

# Daily dataset names, as used in the loaded-days metadata and the CSV folder layout.
ACQUISITIONS = "acquisitions"
AD = "ad"
IAP = "iap"
DATASETS = (ACQUISITIONS, AD, IAP)
REVENUE_DATASETS = (AD, IAP)
