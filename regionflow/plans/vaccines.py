"""Vaccination jobs: daily series, latest figures, dose register and state feed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.casts import whole_number
from regionflow.functions.dates import parse_date
from regionflow.operators import metrics, timeseries
from regionflow.operators.relational import latest_per_key
from regionflow.plans.dashboard import country_of_feed
from regionflow.plans.loads import LOCATION_DATE_FORMATS, focus_country
from regionflow.sources.tables import read_table


def _vacc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vaccinations")


def daily_change_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change of total doses per location, only across consecutive reported days."""
    return timeseries.daily_change_raw(_vacc(spark, tables_dir), ["location"], "date",
                                       "total_vaccinations", out="daily_vaccinations_raw")


def interpolate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's cumulative doses on every calendar day of its reporting span."""
    return timeseries.interpolate_daily(_vacc(spark, tables_dir), ["location"], "date",
                                        "total_vaccinations")


def smoothed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day mean of new doses per day, from the gap-filled cumulative series."""
    return timeseries.smoothed_daily(_vacc(spark, tables_dir), ["location"], "date",
                                     "total_vaccinations", out="daily_vaccinations")


def vaccination_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported days on which a location's cumulative doses fell below the previous report."""
    return timeseries.downward_revisions(_vacc(spark, tables_dir), ["location"], "date",
                                         "total_vaccinations")


def share_doses_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of shipped doses administered, per location and date."""
    day = _vacc(spark, tables_dir).groupBy("location", "date").agg(
        F.max("total_vaccinations").alias("total_vaccinations"),
        F.max("total_distributed").alias("total_distributed"))
    both = day.where(F.col("total_vaccinations").isNotNull() & F.col("total_distributed").isNotNull())
    return metrics.share_doses_used(both, "total_vaccinations", "total_distributed")


def latest_vaccinations_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of each location's latest date with a reported total."""
    rows = _vacc(spark, tables_dir).where(F.col("total_vaccinations").isNotNull()).drop("iso_code")
    return latest_per_key(rows, ["location"], "date")


def flag_special_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations flagged as aggregates or sub-national areas by code prefix."""
    locs = read_table(spark, tables_dir, "vaccine_locations").select("location", "iso_code")
    return metrics.flag_special_locations(locs)


def vaccine_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: vaccines used so far and the last date of the per-vaccine feed."""
    return metrics.vaccine_list(read_table(spark, tables_dir, "doses_by_vaccine"))


def vaccine_list_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose metadata vaccine list differs from the vaccines actually reported."""
    reported = read_table(spark, tables_dir, "doses_by_vaccine").groupBy("location").agg(
        metrics.sorted_name_set(F.col("vaccine")).alias("reported")).where(F.size("reported") > 0)
    listed = read_table(spark, tables_dir, "vaccine_locations").select(
        "location", metrics.listed_names("vaccines").alias("listed"))
    both = listed.join(reported, "location")
    return both.where(F.col("listed") != F.col("reported")).select(
        "location",
        F.array_sort(F.array_except("listed", "reported")).alias("only_listed"),
        F.array_sort(F.array_except("reported", "listed")).alias("only_reported"))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each location's series lags the newest report, and whether its metadata agrees."""
    reported = _vacc(spark, tables_dir).where(F.col("total_vaccinations").isNotNull())
    last = reported.groupBy("location").agg(F.max("date").alias("last_reported"))
    newest = reported.agg(F.max("date")).first()[0]
    locs = read_table(spark, tables_dir, "vaccine_locations").select(
        "location", parse_date("last_observation_date", LOCATION_DATE_FORMATS).alias("last_observation_date"))
    joined = locs.join(last, "location", "left")
    return joined.select(
        "location", "last_reported", "last_observation_date",
        F.date_diff(F.lit(newest).cast("date"), F.col("last_reported")).cast("int").alias("days_behind"),
        (F.col("last_observation_date") == F.col("last_reported")).alias("agrees"))


def _latest_per_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "doses_by_vaccine").where(F.col("total_vaccinations").isNotNull())
    best = rows.groupBy("location", "vaccine").agg(
        F.max(F.struct("date", "total_vaccinations")).alias("b"))
    return best.select("location", "vaccine", F.col("b.date").alias("date"),
                       F.col("b.total_vaccinations").alias("total_vaccinations"))


def vaccine_totals_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per vaccine across locations, from each location's latest report of it."""
    return _latest_per_vaccine(spark, tables_dir).groupBy("vaccine").agg(
        F.count(F.lit(1)).alias("locations"), F.sum("total_vaccinations").alias("total_vaccinations"))


def vaccine_mix_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vaccine's share of a location's doses, from the latest report per vaccine."""
    latest = _latest_per_vaccine(spark, tables_dir)
    total = F.sum("total_vaccinations").over(Window.partitionBy("location"))
    return latest.withColumn("share", F.try_divide(F.col("total_vaccinations").cast("double"),
                                                   total.cast("double")))


def age_coverage_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest coverage per location and age group, values as reported."""
    rows = read_table(spark, tables_dir, "doses_by_age")
    best = rows.groupBy("location", "age_group").agg(
        F.max(F.struct("date", "people_vaccinated_per_hundred",
                       "people_fully_vaccinated_per_hundred")).alias("b"))
    return best.select("location", "age_group", "b.date", "b.people_vaccinated_per_hundred",
                       "b.people_fully_vaccinated_per_hundred")


def _doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dose_records")


def dose_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: doses given, people with a dose, people fully vaccinated."""
    return metrics.dose_counts(_doses(spark, tables_dir), ["location"])


def approx_distinct_vaccinated(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people vaccinated per location (HyperLogLog++ sketches).

    Sketches merge across partitions, so even a location holding a third of
    the register costs one fixed-size sketch per task.
    """
    return _doses(spark, tables_dir).groupBy("location").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("people_vaccinated_approx"))


def dose_interval_by_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from first to second dose per vaccine, over people with both recorded.

    The median is the lower middle value (``percentile_disc``), exact; its
    per-vaccine state is a count per distinct interval, bounded by the number
    of distinct day counts.
    """
    d = _doses(spark, tables_dir)
    per_person = d.groupBy("person_id").agg(
        F.min(F.when(F.col("dose_number") == 1,
                     F.struct("administered_on", "dose_id", "vaccine"))).alias("first"),
        F.min(F.when(F.col("dose_number") == 2, F.col("administered_on"))).alias("second_on"))
    both = per_person.where(F.col("first").isNotNull() & F.col("second_on").isNotNull()).select(
        F.col("first.vaccine").alias("vaccine"),
        F.date_diff("second_on", "first.administered_on").alias("days"))
    return both.groupBy("vaccine").agg(
        F.count(F.lit(1)).alias("people"),
        F.min("days").cast("int").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.avg("days").alias("mean_days"),
        F.max("days").cast("int").alias("max_days"))


def doses_without_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with a later dose but no first-dose record in the register."""
    per_person = _doses(spark, tables_dir).groupBy("person_id").agg(
        F.max((F.col("dose_number") == 1).cast("int")).alias("_has_first"),
        F.max((F.col("dose_number") >= 2).cast("int")).alias("_has_later"),
        F.min("dose_number").cast("int").alias("first_recorded_dose"),
        F.min("administered_on").alias("first_date"),
        F.count_distinct("dose_id").alias("records"))
    return per_person.where((F.col("_has_later") == 1) & (F.col("_has_first") == 0)).select(
        "person_id", "first_recorded_dose", "first_date", "records")


def _state_feed(spark: SparkSession, tables_dir: str, trim_state: bool = True) -> DataFrame:
    """The state feed with exact repeats removed, date parsed and state trimmed."""
    feed = read_table(spark, tables_dir, "state_vaccine_feed").distinct()
    state = F.trim("state") if trim_state else F.col("state")
    return feed.select(state.alias("state"), "district",
                       parse_date("updated_on", ("dd/MM/yyyy",)).alias("date"),
                       *[c for c in feed.columns if c not in ("state", "district", "updated_on")])


def _codes_of(spark: SparkSession, tables_dir: str, country: str | None) -> DataFrame:
    if country is None:
        country = focus_country(spark, tables_dir)
    return read_table(spark, tables_dir, "place_codes").where(
        F.col("country_region") == F.lit(country)).select(
        F.col("province_state").alias("state"), "population")


def per_capita(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    """Doses per 100 people per state and date, from district figures and state population."""
    feed = _state_feed(spark, tables_dir, trim_state=False)
    doses = feed.groupBy("state", "date").agg(
        F.sum(whole_number("total_doses_administered")).alias("doses"))
    joined = doses.join(_codes_of(spark, tables_dir, country), "state", "left")
    return metrics.per_capita(joined, "doses", "population", 100.0, out="doses_per_hundred").select(
        "state", "date", "doses", "population", "doses_per_hundred")


def state_daily_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily doses per state from cumulative district totals."""
    feed = _state_feed(spark, tables_dir)
    totals = feed.groupBy("state", "date").agg(
        F.sum(whole_number("total_doses_administered")).alias("total_doses")).where(
        F.col("total_doses").isNotNull())
    w = Window.partitionBy("state").orderBy("date")
    return totals.withColumn("daily_doses", F.when(
        F.date_diff(F.col("date"), F.lag("date").over(w)) == 1,
        F.col("total_doses") - F.lag("total_doses").over(w)))


def _latest_state_sums(spark: SparkSession, tables_dir: str, cols: dict[str, str]) -> DataFrame:
    """Per state, sums of ``cols`` over the rows of its latest feed date."""
    feed = _state_feed(spark, tables_dir)
    per_day = feed.groupBy("state", "date").agg(
        *[F.sum(whole_number(src)).alias(out) for out, src in cols.items()])
    best = per_day.groupBy("state").agg(F.max(F.struct("date", *cols)).alias("b"))
    return best.select("state", "b.date", *[f"b.{c}" for c in cols])


def state_gender_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of vaccinated individuals per state, on its latest feed date."""
    sums = _latest_state_sums(spark, tables_dir, {
        "male": "male_individuals_vaccinated", "female": "female_individuals_vaccinated",
        "transgender": "transgender_individuals_vaccinated"})
    total = (F.coalesce("male", F.lit(0)) + F.coalesce("female", F.lit(0))
             + F.coalesce("transgender", F.lit(0)))
    share = F.when(F.col("male").isNull() & F.col("female").isNull() & F.col("transgender").isNull(),
                   F.lit(None)).otherwise(
        F.try_divide(F.coalesce("female", F.lit(0)).cast("double"), total.cast("double")))
    return sums.withColumn("female_share", share)


def state_vaccine_coverage(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    """Share of each state's population with a first and a second dose, latest feed date."""
    sums = _latest_state_sums(spark, tables_dir, {
        "first": "first_dose_administered", "second": "second_dose_administered"})
    joined = sums.join(_codes_of(spark, tables_dir, country), "state")
    out = metrics.per_capita(joined, "first", "population", 100.0, out="pct_first")
    out = metrics.per_capita(out, "second", "population", 100.0, out="pct_second")
    return out.select("state", "date", "first", "second", "population", "pct_first", "pct_second")


def state_code_misses(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    """States of the feed (exact text) without a code row, with their row counts."""
    counts = read_table(spark, tables_dir, "state_vaccine_feed").where(
        F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(_codes_of(spark, tables_dir, country).select("state"), "state", "left_anti")


def district_daily_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily doses per district from the state feed's cumulative district totals.

    Exact repeated rows count once; the state is trimmed; a district's total
    on a date sums its rows' whole-number doses (dates with no value give no
    row), and daily doses are the change from the previous calendar day,
    NULL when that day has no row. The window holds one district's dates.
    """
    feed = _state_feed(spark, tables_dir)
    totals = feed.groupBy("state", "district", "date").agg(
        F.sum(whole_number("total_doses_administered")).alias("total_doses")).where(
        F.col("total_doses").isNotNull())
    w = Window.partitionBy("state", "district").orderBy("date")
    return totals.withColumn("daily_doses", F.when(
        F.date_diff(F.col("date"), F.lag("date").over(w)) == 1,
        F.col("total_doses") - F.lag("total_doses").over(w)))


def state_doses_per_million(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    """Smoothed new doses per day per million people, per state.

    A district's doses between two reported dates are spread evenly over the
    days between them. The windows hold one district's dates, then one state's days.
    """
    doses = timeseries.reported_totals(_state_feed(spark, tables_dir).where(F.col("date").isNotNull()),
                                       ["state", "district"], "date", "total_doses_administered")
    w = Window.partitionBy("state", "district").orderBy("date")
    spans = doses.select("state", F.lag("date").over(w).alias("since"), F.col("date").alias("until"),
                         (F.col("total_doses_administered") - F.lag("total_doses_administered").over(w)).alias("change"))
    days = F.explode(F.sequence(F.date_add("since", 1), F.col("until")))
    new = (spans.where("since is not null")
           .select("state", days.alias("date"), (F.col("change") / F.date_diff("until", "since")).alias("change"))
           .groupBy("state", "date").agg(F.sum("change").alias("new_doses")))
    week = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    smoothed = new.withColumn("daily_doses", F.avg("new_doses").over(week))
    country = country or country_of_feed(read_table(spark, tables_dir, "place_codes"), read_table(spark, tables_dir, "state_vaccine_feed"))
    joined = smoothed.join(_codes_of(spark, tables_dir, country), "state", "left")
    return metrics.per_capita(joined, "daily_doses", "population", 1e6, out="daily_doses_per_million").select(
        "state", "date", "new_doses", "daily_doses", "population", "daily_doses_per_million")


def dose_completion_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of people with a first dose who have every dose of their schedule, per location of the first dose.

    One aggregation per person keeps the first dose and the set of dose
    numbers, so repeated records change nothing.
    """
    first = F.when(F.col("dose_number") == 1, F.struct("administered_on", "dose_id", "location", "doses_required"))
    people = read_table(spark, tables_dir, "dose_records").groupBy("person_id").agg(
        F.min(first).alias("first"), F.collect_set("dose_number").alias("given")).where("first is not null")
    lacking = F.array_except(F.sequence(F.lit(1), F.col("first.doses_required")), F.col("given"))
    return people.select("first.location", (F.size(lacking) == 0).cast("long").alias("done")).groupBy("location").agg(
        F.count("*").alias("people_first_dose"), F.sum("done").alias("people_completed"),
        F.avg("done").alias("completion_share"))


def dose_register_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative doses and people per location and calendar day, from the register of single doses.

    Copies of a dose count once. A person is fully vaccinated while they have as many doses
    at the location as the largest requirement among them, so a later dose with a higher one
    can take them out again. Windows hold one person's doses or one location's days; each day
    with doses is carried on to the next, so no calendar is joined.
    """
    doses = read_table(spark, tables_dir, "dose_records").dropDuplicates(["dose_id"])
    visits = doses.groupBy("location", "person_id", F.col("administered_on").alias("date")).agg(
        F.count("*").alias("doses"), F.max("doses_required").alias("required"))
    own = Window.partitionBy("location", "person_id").orderBy("date")
    full = (F.sum("doses").over(own) >= F.max("required").over(own)).cast("int")
    states = visits.select("location", "date", "doses", (F.row_number().over(own) == 1).cast("int").alias("people"), full.alias("full"),
                           "person_id")
    changes = states.withColumn("change", F.col("full") - F.coalesce(F.lag("full").over(own), F.lit(0)))
    days = changes.groupBy("location", "date").agg(*[F.sum(c).alias(c) for c in ("doses", "people", "change")])
    place = Window.partitionBy("location").orderBy("date")
    last = F.coalesce(F.date_sub(F.lead("date").over(place), 1), F.col("date"))
    totals = days.select("location", "date", last.alias("last"), F.sum("doses").over(place).alias("total_vaccinations"),
                         F.sum("people").over(place).alias("people_vaccinated"),
                         F.sum("change").over(place).alias("people_fully_vaccinated"))
    return totals.select("location", F.explode(F.sequence("date", "last")).alias("date"), "total_vaccinations",
                         "people_vaccinated", "people_fully_vaccinated")


def vaccination_series_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published series: every location and day with its counts, daily and smoothed changes and shares of people.

    A day's counts are its largest reported ones. ``daily_vaccinations_raw`` needs totals on
    two days in a row, ``daily_vaccinations`` is the seven-day mean of changes spread evenly
    between reports. The population is the newest that the merged feed knows.
    """
    counts = ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated")
    reports = _vacc(spark, tables_dir)
    days = F.explode(F.sequence("first", "last")).alias("date")
    calendar = (reports.groupBy("location").agg(F.min("iso_code").alias("iso_code"), F.min("date").alias("first"), F.max("date").alias("last"))
                .select("location", "iso_code", days))
    reported = reports.groupBy("location", "date").agg(*[F.max(c).alias(c) for c in counts])
    people = (read_table(spark, tables_dir, "merged_feed").where("population is not null").groupBy("location")
              .agg(F.max(F.struct("date", "population"))["population"].alias("population")))
    before = F.lag("total_vaccinations").over(Window.partitionBy("location").orderBy("date"))
    series = (calendar.join(reported, ["location", "date"], "left")
              .withColumn("daily_vaccinations_raw", F.col("total_vaccinations") - before)
              .join(smoothed_daily(spark, tables_dir), ["location", "date"], "left").join(people, "location", "left"))
    for c in counts:
        series = metrics.per_capita(series, c, "population", 100, out=f"{c}_per_hundred")
    series = metrics.per_capita(series, "daily_vaccinations", "population", 1e6, out="daily_vaccinations_per_million")
    return series.select("location", "iso_code", "date", *counts, "daily_vaccinations_raw", "daily_vaccinations",
                         *[f"{c}_per_hundred" for c in counts], "daily_vaccinations_per_million")
