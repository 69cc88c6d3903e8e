"""Domain constants for the two data sources: measure IDs, census codes and tier labels."""

# Prevalence value types. The models use crude prevalence.
CRUDE = "CrdPrv"
AGE_ADJUSTED = "AgeAdjPrv"

# The estimates include a national aggregate, identified by this unpadded key and state.
NATION_KEY = "59"
NATION_STATE = "US"

# State FIPS codes run from 01 to 56; these five were never assigned.
STATE_DIGITS = 2
UNASSIGNED_STATE_CODES = (3, 7, 14, 43, 52)
STATE_CODES = tuple(
    f"{code:02d}" for code in range(1, 57) if code not in UNASSIGNED_STATE_CODES
)

# Years of the loaded releases.
CENSUS_YEAR = 2022
ESTIMATE_YEARS = (2022, 2023)

# All published measure IDs.
ALL_MEASURES = tuple("""
    ACCESS2 ARTHRITIS BINGE BPHIGH BPMED CANCER CASTHMA CHD CHECKUP CHOLSCREEN COGNITION
    COLON_SCREEN COPD CSMOKING DENTAL DEPRESSION DIABETES DISABILITY EMOTIONSPT FOODINSECU
    FOODSTAMP GHLTH HEARING HIGHCHOL HOUSINSECU INDEPLIVE LACKTRPT LONELINESS LPA MAMMOUSE MHLTH
    MOBILITY OBESITY PHLTH SELFCARE SHUTUTILITY SLEEP STROKE TEETHLOST VISION
    """.split())

# These measures are surveyed every other year, so they come from the earlier release year.
BIENNIAL_MEASURES = ("COLON_SCREEN", "DENTAL", "MAMMOUSE", "SLEEP", "TEETHLOST")

# Chronic conditions that make up the burden index.
CORE_MEASURES = (
    "DIABETES",
    "OBESITY",
    "BPHIGH",
    "CHD",
    "STROKE",
    "COPD",
    "CASTHMA",
    "DEPRESSION",
)

# Measures in the wide extract (one row per county), in column order.
WIDE_MEASURES = tuple("""
    ACCESS2 ARTHRITIS BINGE BPHIGH CASTHMA CHD CHECKUP COLON_SCREEN COPD CSMOKING DENTAL
    DEPRESSION DIABETES GHLTH HIGHCHOL LPA MAMMOUSE MHLTH OBESITY STROKE
    """.split())

# Food, housing and transport insecurity.
SOCIAL_RISK_MEASURES = ("FOODINSECU", "HOUSINSECU", "LACKTRPT")

# Census columns used as county features in the models.
DEMOGRAPHIC_FIGURES = (
    "median_household_income",
    "pct_uninsured",
    "pct_below_poverty",
    "pct_65_plus",
    "median_age",
    "pct_white",
    "pct_black",
    "pct_asian",
    "pct_hispanic",
)

# Census variable codes by column. The age bands are consecutive lines of table B01001.
AGE_BAND_CODES = {
    f"{sex}_{band}": f"B01001_{first_line + offset:03d}E"
    for sex, first_line in (("male", 20), ("female", 44))
    for offset, band in enumerate(
        ("65_66", "67_69", "70_74", "75_79", "80_84", "85_plus")
    )
}
DETAIL_CODES = {
    "total_population": "B01003_001E",
    "median_age": "B01002_001E",
    "median_household_income": "B19013_001E",
    "pop_white_alone": "B02001_002E",
    "pop_black_alone": "B02001_003E",
    "pop_asian_alone": "B02001_005E",
    "pop_hispanic_latino": "B03002_012E",
    **AGE_BAND_CODES,
    "poverty_universe": "B17001_001E",
    "pop_below_poverty": "B17001_002E",
}
PROFILE_CODES = {"pct_uninsured": "DP03_0099PE"}
ENDPOINT_CODES = {"detail": DETAIL_CODES, "profile": PROFILE_CODES}

# The census encodes withheld values as sentinels below this threshold.
WITHHELD_SENTINEL_THRESHOLD = -99_999_900

# Tiers as (exclusive upper bound, label); the last one is open-ended.
SIZE_TIERS = (
    (25_000, "Rural (<25k)"),
    (100_000, "Small (25k–100k)"),
    (500_000, "Mid-size (100k–500k)"),
    (1_000_000, "Large (500k–1M)"),
    (None, "Metro (1M+)"),
)
DENTAL_TIERS = (
    (50, "Very low dental access (<50%)"),
    (60, "Low dental access (50–60%)"),
    (70, "Moderate dental access (60–70%)"),
    (None, "Higher dental access (70%+)"),
)
SIZE_LABELS = tuple(label for _, label in SIZE_TIERS)

# Composition groups as (column, minimum percentage, label); the first match applies.
COMPOSITION_GROUPS = (
    ("pct_hispanic", 50, "Majority Hispanic"),
    ("pct_black", 30, "High Black share (≥30%)"),
    ("pct_white", 75, "Majority White (≥75%)"),
)
MIXED_COMPOSITION = "Mixed / Other"

# Maps each quartile column of the county dimension to its source column.
QUARTILE_FIGURES = {
    "income_quartile": "median_household_income",
    "uninsured_quartile": "pct_uninsured",
    "poverty_quartile": "pct_below_poverty",
    "population_quartile": "total_population",
}
