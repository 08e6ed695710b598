"""Data model constants: key columns, metric names and dimension values.

Population counts are in thousands and GDP is in millions. Rates are percentages.
"""

# Key columns. Provinces and releases are unique only within a territory.
TERRITORY_KEY = ["territory_id"]
RELEASE_KEY = ["territory_id", "release_id"]
PROVINCE_KEY = ["territory_id", "province"]
SECTOR_KEY = ["territory_id", "sector"]
SERIES_KEY = ["territory_id", "sector", "province"]
TERRITORY_QUARTER_KEY = [*TERRITORY_KEY, "quarter_start"]
PROVINCE_QUARTER_KEY = [*PROVINCE_KEY, "quarter_start"]
SECTOR_QUARTER_KEY = [*SECTOR_KEY, "quarter_start"]
SERIES_QUARTER_KEY = [*SERIES_KEY, "quarter_start"]

# The nine metrics in a labour status block, in report order.
LABOUR_METRICS = [
    "working_age_population",
    "labour_force",
    "employed",
    "unemployed",
    "outside_labour_force",
    "participation_rate",
    "absorption_rate",
    "inactivity_rate",
    "unemployment_rate",
]
AGE_METRICS = ["population", *LABOUR_METRICS[1:]]

# Quarterly metrics that are averaged by year for comparison with GDP.
ANNUAL_METRICS = [
    "unemployment_rate",
    "absorption_rate",
    "employed",
    "labour_force",
    "working_age_population",
]

# The four measures of provincial GDP.
GDP_METRICS = [
    "constant_price_growth_pct",
    "constant_price_rand",
    "current_price_pct",
    "current_price_rand",
]

# The ten standard sectors, in report order. Reports may include other sectors.
SECTORS = [
    "Agriculture",
    "Mining",
    "Manufacturing",
    "Utilities",
    "Construction",
    "Trade",
    "Transport",
    "Finance",
    "Community and social services",
    "Private households",
]

# The age groups in the youth cohort, the cohort's label and the count columns summed across it.
YOUTH_AGE_GROUPS = ["15-24", "25-34"]
YOUTH_COHORT = "15-34"
YOUTH_COUNTS = ["population", "labour_force", "employed", "unemployed"]

# The province value that data providers use for a territory-level total.
ALL_PROVINCES = "All provinces"
