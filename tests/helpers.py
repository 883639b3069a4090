"""Small tables built by the tests."""

from pyspark.sql import SparkSession

CITY_COLUMNS = [
    "city_id", "city_name", "state", "region", "avg_monthly_rent_1bhk", "avg_monthly_rent_2bhk",
    "avg_salary_fresher", "avg_salary_3yr_exp", "cost_of_living_index", "pollution_aqi_avg",
    "green_space_index", "public_transport_score", "hospital_beds_per_lakh", "health_centres_per_lakh",
    "crude_death_rate", "school_quality_index", "crime_index", "tech_job_count_index",
    "startup_ecosystem_score", "min_lat", "max_lat", "min_lon", "max_lon",
]
CITY_SCHEMA = ("city_id int, city_name string, state string, region string, " + ", ".join(
    f"{c} double" for c in CITY_COLUMNS[4:]))

# Six cities: 2BHK rent, fresher pay, 3-year pay, cost index, AQI, green,
# beds, centres, death rate, school, crime, tech, startup.
SIX = [
    ("Mumbai", 62000, 550000, 1250000, 100, 145, 28, 134.72, 1.35, 5.8, 72, 52, 78, 72),
    ("Bengaluru", 42000, 600000, 1450000, 85, 62, 38, 38, 0.23, 5.2, 78, 45, 98, 96),
    ("Chennai", 28000, 480000, 1050000, 72, 58, 22, 0, 0.14, 6.4, 76, 40, 68, 55),
    ("Pune", 31000, 520000, 1150000, 75, 78, 42, 42, 2.5, 4.1, 80, 38, 75, 68),
    ("Delhi", 40000, 580000, 1400000, 92, 215, 18, 55, 3.2, 4.5, 70, 58, 70, 65),
    ("Hyderabad", 29000, 560000, 1300000, 68, 68, 30, 48, 2.8, 5.0, 74, 42, 88, 80),
]


def city_rows(spark: SparkSession, rows=SIX, boxes=None):
    out = []
    for i, r in enumerate(rows, start=1):
        name, rent2, fresh, sal3, col, aqi, green, beds, centres, death, school, crime, tech, startup = r
        box = boxes[i - 1] if boxes else (10.0 + i, 10.5 + i, 70.0 + i, 70.5 + i)
        out.append((i, name, "S", "R", float(rent2) * 0.6, float(rent2), float(fresh), float(sal3), float(col),
                    float(aqi), float(green), 50.0, None if beds is None else float(beds),
                    None if centres is None else float(centres), None if death is None else float(death),
                    float(school), float(crime), float(tech), float(startup), *[float(b) for b in box]))
    return spark.createDataFrame(out, CITY_SCHEMA)
