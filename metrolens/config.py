"""Rules and constants of the scoring, cleaning and estimate jobs.

Each value that must equal the published method is stated here once, in
natural order, so that the jobs read them instead of repeating literals.
"""

from __future__ import annotations

# The three user personas, in the sorted order used for codes.
PERSONAS = ["budget_focused", "early_career", "family_focused"]

# Score dimensions in tie-break order, with their output column and the
# driver label shown to users.
DIMENSIONS = [
    ("income", "income_score", "Income vs. Cost of Living"),
    ("affordability", "affordability_score", "Affordability"),
    ("healthcare", "healthcare_score", "Healthcare Access"),
    ("environment", "environment_score", "Environment & Pollution"),
    ("career", "career_growth_score", "Career Growth"),
    ("family", "family_fit_score", "Family Fit"),
]
SCORE_COLUMNS = [c for _, c, _ in DIMENSIONS] + ["adjusted_life_score"]

# Persona weights of the composite score, per dimension in DIMENSIONS order:
# income, affordability, healthcare, environment, career, family.
PERSONA_WEIGHTS = {
    "early_career": [0.30, 0.20, 0.10, 0.10, 0.25, 0.05],
    "family_focused": [0.10, 0.20, 0.25, 0.15, 0.00, 0.30],
    "budget_focused": [0.25, 0.35, 0.10, 0.20, 0.05, 0.05],
}

# Bonus added to family fit when the user has children, before clipping.
CHILDREN_BONUS = 5.0

# The 13 city attributes that enter the scores.
SCORED_ATTRIBUTES = [
    "avg_salary_fresher", "avg_salary_3yr_exp", "cost_of_living_index",
    "avg_monthly_rent_2bhk", "hospital_beds_per_lakh", "health_centres_per_lakh",
    "crude_death_rate", "pollution_aqi_avg", "green_space_index",
    "tech_job_count_index", "startup_ecosystem_score", "school_quality_index",
    "crime_index",
]

# Comparison requests: fewest and (default) most cities per request.
MIN_COMPARED = 2
MAX_COMPARED = 3

# Colour bands of the score grid: green at or above the first, amber at or
# above the second, red below.
BAND_GREEN = 70.0
BAND_AMBER = 45.0

# Salary conversion grid of the salary model: 30,000 + 54,000 k for k = 0..5.
GRID_BASE_SALARY = 30000.0
GRID_SALARY_STEP = 54000.0
GRID_STEPS = 6
MATRIX_BASE = 100000.0

# Verdict thresholds (percent) of the salary delta report.
DELTA_SAME_BAND = 0.5

# Vital-statistics layouts and where their annual totals come from.
LAYOUT_TOTALS = {
    "municipal_split": ("total_births", "total_deaths"),
    "rates_given": ("total_births", "total_deaths"),
    "component_deaths": ("total_births", "total_deaths"),
    "registration": ("births_reported", "deaths_reported"),
    "sex_split": (None, None),  # births male + female, deaths male + female
}

# Columns of a yearly births and deaths file, by layout.  A file has the layout
# whose columns its header names.
LAYOUT_COLUMNS = {
    "municipal_split": ["city", "year", "births_male", "births_female", "total_births", "municipal_births",
                        "deaths_male", "deaths_female", "total_deaths", "municipal_deaths"],
    "registration": ["city", "year", "births_reported", "births_registered", "deaths_reported", "deaths_registered"],
    "component_deaths": ["city", "year", "total_births", "deaths_male", "deaths_female", "deaths_others", "total_deaths"],
    "sex_split": ["city", "year", "births_male", "births_female", "deaths_male", "deaths_female", "infant_deaths", "partial_year"],
    "rates_given": ["city", "year", "births_male", "births_female", "total_births", "deaths_male", "deaths_female",
                    "total_deaths", "infant_deaths", "crude_death_rate", "crude_birth_rate_per_1000",
                    "crude_death_rate_per_1000", "data_source"],
}

# Facility rules per layout: the public-ownership test on the trimmed,
# lowercased type; the bed-data rule; provenance and confidence.
FACILITY_PUBLIC_CONTAINS = {"municipal_split": ["municipal"]}
FACILITY_PUBLIC_ALWAYS = ["registration"]
FACILITY_PUBLIC_EQUALS = {
    "component_deaths": ["govt", "ward council", "district council"],
    "sex_split": ["govt", "council"],
    "rates_given": ["govt", "corporation", "municipal"],
}
FACILITY_BEDS_ANY = ["municipal_split"]
FACILITY_BEDS_NEVER = ["registration"]
FACILITY_PROVENANCE = {
    "municipal_split": ("real", 0.80),
    "registration": ("real", 0.75),
    "rates_given": ("real", 1.00),
    "component_deaths": ("synthetic", 0.70),
    "sex_split": ("synthetic", 0.70),
}

# Estimates for cities without facility lines: assumed population in lakh,
# public share and confidence.
ESTIMATE_POPULATION_LAKH = 105.0
ESTIMATE_PUBLIC_SHARE = 0.37
ESTIMATE_CONFIDENCE = 0.45

# Estimates for cities without vital rows: first year, number of years,
# base births and deaths with yearly growth, sex splits and rate steps.
VITAL_ESTIMATE_FIRST_YEAR = 2018
VITAL_ESTIMATE_YEARS = 7
VITAL_ESTIMATE_BIRTHS = (75200.0, 0.021, 0.515, 0.485)
VITAL_ESTIMATE_DEATHS = (45200.0, 0.018, 0.535, 0.465)
VITAL_ESTIMATE_DEATH_RATE_STEP = 0.05
VITAL_ESTIMATE_BIRTH_RATE_OFFSET = 8.4
VITAL_ESTIMATE_BIRTH_RATE_STEP = 0.08

# Density defaults when neither measured nor stored values exist.
DEFAULT_BEDS_PER_LAKH = 40.0
DEFAULT_CENTRES_PER_LAKH = 2.5
DENSITY_YEAR = 2024

# Departmental report layout: header line, first and last data line, and the
# number of cells kept (serial, department, subject, 12 months, total).
REPORT_HEADER_LINE = 4
REPORT_FIRST_DATA_LINE = 5
REPORT_LAST_DATA_LINE = 52
REPORT_CELLS = 16
REPORT_HEADER_MARK = "SR"
REPORT_HEADER_NAMES = ["department", "subject"]  # after the mark
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Report subjects picked by the report vitals summary, with output columns.
REPORT_VITAL_SUBJECTS = [
    ("Total births", "total_births"),
    ("Male births", "male_births"),
    ("Female births", "female_births"),
    ("Total deaths", "total_deaths"),
    ("Male deaths", "male_deaths"),
    ("Female deaths", "female_deaths"),
    ("Infant deaths", "infant_deaths"),
]

# Diseases of the burden table: subjects counted as cases and as deaths.
DISEASE_SUBJECTS = [
    ("dengue", ["Dengue cases"], ["Dengue deaths"]),
    ("malaria", ["Malaria cases"], []),
    ("swine flu", ["Swine flu cases"], ["Swine flu deaths"]),
    ("rabies", ["Rabies cases"], ["Rabies deaths (dog bite)", "Rabies deaths (other)"]),
    ("cholera", ["Cholera cases"], []),
]

# Default control totals checked on every report: subject and expected
# annual total.
CONTROL_TOTALS = [
    ("Dengue cases", 6390),
    ("Swine flu cases", 703),
    ("Swine flu deaths", 157),
    ("Total births", 54669),
    ("Infant deaths", 2040),
]

# Raw pollutant names (trimmed, lowercased) and their canonical names.
POLLUTANT_ALIASES = {"pm25": "pm25", "pm2.5": "pm25", "pm10": "pm10", "no2": "no2"}
POLLUTANTS = ["pm25", "pm10", "no2"]

# Profile request rules.
PROFILE_AGE = (18, 80)
PROFILE_DEPENDENTS = (0, 10)
EXPERIENCE_RANGE = (0, 50)

# Cities that the monthly trend table shows side by side.
TREND_CITIES = ("Velmora", "Velvik")
