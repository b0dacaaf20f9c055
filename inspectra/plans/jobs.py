"""One job per analysis question.

Each job takes a session and the folder holding the tables
(``inspections``, ``listing_responses``, ``cuisine_vocab``,
``violation_catalog`` as Parquet) and returns a DataFrame.  Jobs that
deliver files write them under the session's shared folder and return the
written data.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators import (
    addresses, clusters, comparison, deliveries, estimate, features, linkage, listing_grades, models, neighbours, prepare, profiles,
    quality, ratings, risk, sampling, selection, visits,
)
from inspectra.plans import flows
from inspectra.session import materialize, new_output_dir
from inspectra.sources import readers, sinks
from inspectra.sources.schemas import LINKED


# ---------------------------------------------------------------- link and roll up

def link_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linked rows, written as headered CSV; returns the rows read back from it.

    The CSV keeps nulls, empty strings, white space and doubles exactly, so the
    file itself serves as the written table.
    """
    out_dir = out_dir or new_output_dir(spark, "linked-csv")
    sinks.write_csv(flows.linked_rows(spark, data_dir), out_dir)
    return readers.read_csv(spark, out_dir, LINKED)


def link_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows where the address and the phone digits both match (names are not compared); a subset of link_listings."""
    return linkage.link_exact(flows.inspections(spark, data_dir), flows.responses(spark, data_dir))


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked rows rolled up to one row per phone (blank phones merge): every code, row count and the latest row's fields."""
    return linkage.restaurant_rollup(flows.linked_rows(spark, data_dir))


def restaurant_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-phone rollup, written as the restaurants file; returns the rollup."""
    rollup = materialize(restaurants(spark, data_dir), "restaurants")
    sinks.write_restaurants_file(rollup, out_dir or new_output_dir(spark, "restaurants-csv"))
    return rollup


def scrub_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows as text safe for unquoted comma-delimited output: nulls empty, commas turned into slashes."""
    return prepare.scrub_delimiters(flows.linked_rows(spark, data_dir))


def same_phone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded phone test (no match on empty phones) for each distinct linked (phone, display_phone)."""
    return linkage.same_phone_pairs(flows.linked_rows(spark, data_dir))


def name_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loose token-overlap name test for every inspection name and listing name at one address."""
    return linkage.name_match_pairs(flows.inspections(spark, data_dir), flows.responses(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows that have both a price and a score."""
    return prepare.drop_incomplete(flows.linked_rows(spark, data_dir))


def listing_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments and listings grouped into connected clusters through their links; a cluster is named by its smallest camis."""
    edges = clusters.link_edges(flows.inspections(spark, data_dir), flows.responses(spark, data_dir))
    return clusters.connected_clusters(edges)


def code_listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violation code, mean rating, review count and price tier of the listings its citations linked to."""
    return profiles.code_listing_profile(flows.linked_rows(spark, data_dir))


def code_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows per violation code and rating of the listings its citations linked to."""
    return profiles.code_rating_profile(flows.linked_rows(spark, data_dir))


def code_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violation code and listing food category, how many of the category's establishments were cited for it."""
    insp = flows.inspections(spark, data_dir)
    return profiles.code_category_profile(insp, clusters.linked_businesses(insp, flows.responses(spark, data_dir), ["food"]))


def establishment_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one listing that fits each linked establishment best, and how many it was chosen from."""
    resp = flows.responses(spark, data_dir)
    return clusters.best_listings(flows.inspections(spark, data_dir), resp, quality.listing_latest_by_id(resp))


def unlinked_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments that no listing matches, with the reason and their inspection rows."""
    return clusters.unlinked_establishments(flows.inspections(spark, data_dir), flows.responses(spark, data_dir))


def address_variant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed listings for establishments whose address is abbreviated or misspelt on one side."""
    insp, resp = flows.inspections(spark, data_dir), flows.responses(spark, data_dir)
    unlinked = clusters.unlinked_establishments(insp, resp).where(F.col("reason") == "no_listing_at_address")
    return addresses.variant_links(insp, resp, unlinked)


def violation_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violation code, how often an establishment is cited for it again at its next visit."""
    return profiles.violation_repeats(flows.inspections(spark, data_dir))


def link_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What each quarter's delivery of inspections and listings adds to the linked rows, which are kept current in ``store``."""
    return deliveries.deliver_quarters(flows.inspections(spark, data_dir), flows.responses(spark, data_dir),
                                       store or new_output_dir(spark, "linked-store"))


def next_visit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments ranked by the chance that their next inspection scores worse than an A."""
    return risk.next_visit_risk(flows.inspections(spark, data_dir))


def grade_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of three grade models, with violation codes as numbers or as grade shares."""
    return comparison.compare_grade_models(balanced_sample(spark, data_dir))


def time_to_losing_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine, how many establishments still have their A grade after how many days."""
    return visits.time_to_losing_a(flows.inspections(spark, data_dir))


def violation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which violation codes are cited together, and which sets of them go with which grade."""
    return visits.violation_rules(flows.inspections(spark, data_dir))


def code_profile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation codes per quarter, per year and for all time, from stored daily summaries."""
    return visits.code_periods(materialize(visits.daily_code_summaries(flows.inspections(spark, data_dir)), "daily-codes"))


def neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's rating beside those of the listings within 250 metres."""
    return neighbours.neighbour_ratings(quality.listing_current(flows.responses(spark, data_dir), ["rating", "latitude", "longitude"]))


def filter_class(spark: SparkSession, data_dir: str, grade: str = "C") -> DataFrame:
    """The graded inspections of one grade."""
    return prepare.filter_class(graded_inspections(spark, data_dir), grade)


def first_n(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The first rows of the training features, the latest inspections first."""
    rows = features_full(spark, data_dir)
    return sampling.first_n(rows, n, [F.col("date_key").desc(), *[c for c in rows.columns if c != "date_key"]])


# ------------------------------------------------------ recover, balance, profile

def graded_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows with grades recovered within each (name, address, date), without reopening and non-operational inspections."""
    return flows.graded_rows(flows.linked_once(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-size, repeatable samples of A, B and C graded rows (size of the C class), then rows without price or score dropped."""
    return flows.balanced_rows(flows.linked_once(spark, data_dir))


def violation_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code on the balanced sample: mean score and its grade, counts, shares, modal grade."""
    valid = prepare.valid_violations(balanced_sample(spark, data_dir))
    return profiles.code_profile(valid).orderBy("violation_code")


def _codes_and_weights(spark: SparkSession, data_dir: str):
    linked = flows.linked_once(spark, data_dir)
    joint = materialize(flows.balanced_joint_counts(linked), "code-weights")
    return linked, joint, linkage.restaurant_code_counts(linked)


def restaurant_grade_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's grade estimated from joint code weights of the balanced sample, beside its recorded grade."""
    linked, joint, code_counts = _codes_and_weights(spark, data_dir)
    return estimate.restaurant_grade_estimates(linkage.scorable_restaurant_grades(linked), joint, code_counts)


def grade_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the code-weight estimate misses the recorded grade."""
    return estimate.estimate_error(restaurant_grade_estimates(spark, data_dir))


def code_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint A, B and C weights of every code of every restaurant, by its place in the sorted code list."""
    _, joint, code_counts = _codes_and_weights(spark, data_dir)
    return estimate.code_weight_lookup(code_counts, joint)


def scorable_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose packed code list is not empty: phone, name, grade and codes."""
    return estimate.scorable_restaurants(restaurants(spark, data_dir))


def split_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each restaurant's codes as the restaurants file does and unpack them again."""
    packed = C.pack_codes("violation_codes")
    return restaurants(spark, data_dir).select(
        "phone", packed.alias("packed"), F.size(C.unpack_codes(packed)).cast("int").alias("n_parts")
    )


# ----------------------------------------------------------- features and models

def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the seven raw training features of every balanced row."""
    return features.features_full(balanced_sample(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each raw training feature over the balanced sample."""
    return features.feature_ranges(features_full(spark, data_dir), features.FULL_FEATURES)


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven training features rescaled to [0, 1] (constant features unchanged), with labels.

    The raw features are written once: fitting the ranges and applying them
    both read them, and the balanced sample behind them is costly to repeat.
    """
    raw = materialize(features_full(spark, data_dir), "raw-features")
    return features.minmax_scale(raw, features.FULL_FEATURES)


def forest_feature_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scaled features with labels, written as dense LIBSVM text; returns the rows."""
    rows = materialize(forest_features(spark, data_dir), "forest-features")
    sinks.write_libsvm(rows, out_dir or new_output_dir(spark, "forest-libsvm"), "label",
                       list(features.FULL_FEATURES))
    return rows


def _forest_file_path(spark: SparkSession, data_dir: str) -> str:
    path = new_output_dir(spark, "forest-libsvm")
    forest_feature_file(spark, data_dir, path)
    return path


def libsvm_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest features written as LIBSVM and read back as (label, array of 7 doubles)."""
    path = _forest_file_path(spark, data_dir)
    back = readers.read_libsvm(spark, path, len(features.FULL_FEATURES))
    return back.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))


def _trained(spark: SparkSession, data_dir: str, kind: str) -> models.TrainedGradeModel:
    path = _forest_file_path(spark, data_dir)
    data = readers.read_libsvm(spark, path, len(features.FULL_FEATURES))
    return models.train_grade_model(data, kind=kind)


def random_forest_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ten-tree forest predicting grade from the LIBSVM features: importances, ranks and holdout accuracy."""
    t = _trained(spark, data_dir, "forest")
    return models.importance_table(spark, features.FULL_FEATURES, t.importances, t.predictions)


def decision_tree_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single decision tree predicting grade from the LIBSVM features: importances, ranks and holdout accuracy."""
    t = _trained(spark, data_dir, "tree")
    return models.importance_table(spark, features.FULL_FEATURES, t.importances, t.predictions)


def predict_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted labels of the forest's held-out rows."""
    return _trained(spark, data_dir, "forest").predictions


def ungraded_inspection_grades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A suggested grade for every linked inspection without one, by the grade forest, saved to ``out_dir`` and loaded again."""
    linked, folder = flows.linked_once(spark, data_dir), out_dir or new_output_dir(spark, "grade-model")
    raw = materialize(features.features_full(flows.balanced_rows(linked)), "raw-features")
    ranges = features.feature_ranges_wide(raw, features.FULL_FEATURES)
    path = new_output_dir(spark, "forest-libsvm")
    sinks.write_libsvm(features.minmax_apply(raw, ranges, features.FULL_FEATURES), path, "label", list(features.FULL_FEATURES))
    trained = models.train_grade_model(readers.read_libsvm(spark, path, len(features.FULL_FEATURES)))
    models.save_grade_model(trained.model, ranges, folder)
    keys = ["name", "address", "inspection_date"]
    return models.suggest_grades(features.features_full(flows.ungraded_rows(linked), keep=keys), folder, keys)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's held-out row count, correct predictions, accuracy and error."""
    return models.holdout_accuracy(predict_grades(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's held-out rows counted per (true label, predicted label)."""
    return models.confusion_counts(predict_grades(spark, data_dir))


def grade_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square dependence of each training feature on the grade label; the
    features are written once because the statistic reads them in several passes."""
    rows = materialize(forest_features(spark, data_dir), "forest-features")
    return selection.select_by_chi_square(rows, features.FULL_FEATURES)


def vector_index(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Which scaled training features have at most ``max_categories`` distinct values, with their categories."""
    rows = materialize(forest_features(spark, data_dir), "forest-features")
    return features.vector_index(rows, features.FULL_FEATURES, max_categories)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade labels of the balanced sample indexed by descending frequency."""
    return features.string_index(balanced_sample(spark, data_dir), "grade")


def features_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features without the code number, plus a one-hot of the cuisine over the cuisine vocabulary."""
    return features.features_cuisine(balanced_sample(spark, data_dir), flows.cuisine_vocab(spark, data_dir))


def listing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of rating, price, review count, score and grade over all linked rows, text encoded base-37."""
    values = profiles.correlation_inputs(flows.linked_rows(spark, data_dir))
    return profiles.correlation_matrix(values)


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade label with unscaled rating, price tier and review count of every linked row that has a rating and review count."""
    linked = flows.linked_rows(spark, data_dir)
    return linked.where(F.col("rating").isNotNull() & F.col("review_count").isNotNull()).select(
        C.grade_ordinal("grade").cast("double").alias("label"),
        F.col("rating").cast("double").alias("rating"),
        C.price_tier("price").cast("double").alias("price_tier"),
        F.col("review_count").cast("double").alias("review_count"),
    )


def listing_feature_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listing features written as dense LIBSVM text; returns the rows."""
    rows = materialize(listing_features(spark, data_dir), "listing-features")
    sinks.write_libsvm(rows, out_dir or new_output_dir(spark, "listing-libsvm"), "label",
                       ["rating", "price_tier", "review_count"])
    return rows


# ------------------------------------------------------------ inspection tables

def normalized_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows projected to the fourteen linking columns, with title-cased name and built address."""
    return prepare.normalize_inspections(flows.inspections(spark, data_dir))


def filter_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows that carry a grade (not null, not blank)."""
    return prepare.filter_graded(flows.inspections(spark, data_dir))


def exclude_inspection_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows other than reopening and non-operational inspections (case-sensitive substrings)."""
    return prepare.exclude_inspection_types(flows.inspections(spark, data_dir))


def valid_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, score, grade) of rows with a code, a score of at least 0 and grade A, B or C."""
    return prepare.valid_violations(flows.inspections(spark, data_dir))


def recover_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inspection row with the greatest grade known for its establishment and date."""
    rows = flows.inspections(spark, data_dir).select(
        "camis", "inspection_date", "inspection_type", "violation_code", "grade"
    )
    return prepare.recover_grades(rows, ["camis", "inspection_date"], out="recovered_grade")


def restaurant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per establishment: greatest dba, all codes, row count, latest inspection."""
    return linkage.establishment_rollup(flows.inspections(spark, data_dir))


def latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each establishment's latest A, B or C graded date, with its grade and score."""
    return linkage.latest_graded_inspection(flows.inspections(spark, data_dir))


def _valid(spark, data_dir):
    return prepare.valid_violations(flows.inspections(spark, data_dir))


def code_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per violation code over valid rows, with the grade that mean implies."""
    return profiles.code_mean_score(_valid(spark, data_dir))


def code_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per violation code and grade."""
    return profiles.code_profile(_valid(spark, data_dir)).select("violation_code", "n_a", "n_b", "n_c")


def code_grade_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grade among a code's valid rows, with the code's most frequent grade."""
    return profiles.code_grade_conditional(_valid(spark, data_dir))


def code_grade_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint share of each code and grade among all valid rows, with the code's most frequent grade."""
    return profiles.code_grade_joint(_valid(spark, data_dir))


def estimate_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each establishment's grade estimated by summing joint code weights over all its cited codes."""
    table = estimate.code_grade_table(flows.inspections(spark, data_dir), ["camis"])
    return estimate.estimate_establishments(materialize(table, "code-grades"))


def harsh_grade_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections graded B or C whose codes' weights point to grade A."""
    table = estimate.code_grade_table(flows.inspections(spark, data_dir), estimate.INSPECTION_KEYS)
    return estimate.harsh_grade_flags(materialize(table, "code-grades"))


def code_cuisine_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade counts and mean score per violation code and vocabulary cuisine, over valid rows."""
    return profiles.code_cuisine_profile(flows.inspections(spark, data_dir), flows.cuisine_vocab(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct establishments per grade value, null included."""
    return profiles.grade_distribution(flows.inspections(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) inspection rows drawn uniformly without replacement, repeatably for a seed."""
    return sampling.sample_exact(flows.inspections(spark, data_dir), n, seed, sampling.file_row_hash(seed))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every inspection row labelled 'train' (probability 0.7) or 'test', repeatably for a seed."""
    return sampling.train_test_split(flows.inspections(spark, data_dir), 0.7, seed, draw=sampling.file_row_hash(seed))


def approx_restaurants_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct establishments (HyperLogLog++) per violation code."""
    return profiles.approx_restaurants_per_code(flows.inspections(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per grade A, B and C."""
    return profiles.approx_score_quantiles(flows.inspections(spark, data_dir))


def cuisine_one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisine labels indexed by frequency, each with a one-hot of K - 1 slots."""
    return features.one_hot_encoding(flows.inspections(spark, data_dir), "cuisine_description")


def cuisine_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cuisine value with its vocabulary slot (-1 if unknown) and a full-width one-hot."""
    return features.cuisine_one_hot(flows.inspections(spark, data_dir), flows.cuisine_vocab(spark, data_dir))


def inspection_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing rows per rule; failing rows go to the folder ``table=quarantine``, the others to ``table=clean``."""
    flagged = quality.flag_rule_failures(flows.inspections(spark, data_dir), flows.violation_catalog(spark, data_dir))
    base = out_dir or new_output_dir(spark, "validation")
    return quality.rule_failure_counts(sinks.write_apart(flagged, base, F.size("failed_rules") > 0, "clean"))


def late_record_quarantine(spark: SparkSession, data_dir: str, max_lag_days: int = 90,
                           out_dir: str | None = None) -> DataFrame:
    """Rows loaded more than ``max_lag_days`` after the inspection; they go to the
    folder ``table=quarantine`` and the rest to ``table=main``."""
    tagged = prepare.late_records(flows.inspections(spark, data_dir), max_lag_days)
    base = out_dir or new_output_dir(spark, "late-records")
    late = sinks.write_apart(tagged, base, F.col("is_late"), "main")
    return late.select("camis", "inspection_date", "inspection_type", "violation_code", "record_date",
                       "lag_days")


# ------------------------------------------------------------- value mappings

def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct inspection and listing phone text reduced to its ASCII digits."""
    insp = flows.inspections(spark, data_dir).select(F.col("phone").alias("raw"))
    lst = prepare.listing_occurrences(flows.responses(spark, data_dir), ["display_phone"]).select(
        F.col("display_phone").alias("raw")
    )
    values = insp.unionByName(lst).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", C.phone_digits("raw").alias("digits"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listing price text with its tier 1-4 (0 otherwise)."""
    values = prepare.listing_occurrences(flows.responses(spark, data_dir), ["price"]).distinct()
    return values.select("price", C.price_tier("price").alias("price_tier"))


def parsed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score as text and as a number, missing read as 0."""
    values = flows.inspections(spark, data_dir).select("score").distinct()
    return values.select("score", F.col("score").cast("string").alias("score_text"),
                         C.parse_score("score").alias("value"))


def grade_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct grade with its ordinal (A 1, B 2, C 3, P 4, else 0)."""
    values = flows.inspections(spark, data_dir).select("grade").distinct()
    return values.select("grade", C.grade_ordinal("grade").alias("ordinal"))


def inspection_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct inspection date text as the number yyyyMMdd (null if not a valid MM/dd/yyyy date)."""
    values = flows.inspections(spark, data_dir).select("inspection_date").distinct()
    return values.select("inspection_date", C.date_key("inspection_date").alias("date_key"))


def score_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score with the letter grade it implies."""
    values = flows.inspections(spark, data_dir).where(F.col("score").isNotNull()).select("score").distinct()
    return values.select("score", C.score_to_grade("score").alias("implied_grade"))


def code_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct violation code with its decimal fold number (collisions included)."""
    values = flows.inspections(spark, data_dir).select("violation_code").distinct()
    return values.select("violation_code", C.code_number("violation_code").alias("code_number"))


def string_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price and grade text with its base-37 number."""
    prices = prepare.listing_occurrences(flows.responses(spark, data_dir), ["price"]).select(
        F.col("price").alias("text")
    )
    grades = flows.inspections(spark, data_dir).select(F.col("grade").alias("text"))
    values = prices.unionByName(grades).distinct()
    return values.select("text", C.string_number("text").alias("value"))


# ------------------------------------------------------------ listing tables

def explode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business of every listing response, with the response and the 0-based rank."""
    return prepare.explode_listings(flows.responses(spark, data_dir))


def flat_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned business flattened to sixteen fields, each distinct record once."""
    return prepare.flat_listings(flows.responses(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rating, review count, distance and coordinates rescaled to [0, 1] over all flattened listings."""
    cols = ["rating", "review_count", "distance", "latitude", "longitude"]
    flat = flat_listings(spark, data_dir).select(
        "id", *[F.col(c).cast("double").alias(c) for c in cols]
    )
    return features.minmax_scale(flat, cols)


def listing_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per business id, from the most recently fetched response."""
    return quality.listing_latest_by_id(flows.responses(spark, data_dir))


# ------------------------------------------------------- ratings and inspections

def _listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    insp = flows.inspections(spark, data_dir)
    resp = flows.responses(spark, data_dir)
    edges = clusters.link_edges(insp, resp)
    history = ratings.establishment_history(insp)
    listings = quality.listing_latest_by_id(resp)
    return materialize(ratings.listing_history(edges, history, listings), "listing-history")


def listing_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked listing, its rating beside the visits, scores and grades of its establishments."""
    insp, resp = flows.inspections(spark, data_dir), flows.responses(spark, data_dir)
    return ratings.listing_visits(clusters.link_edges(insp, resp), insp, quality.listing_latest_by_id(resp))


def rating_from_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every linked listing from its establishments' inspection
    history, with the held-out RMSE beside the RMSE of predicting the mean."""
    scored, metrics = ratings.predict_ratings(_listing_history(spark, data_dir))
    return scored.crossJoin(F.broadcast(metrics.select("rmse", "baseline_rmse")))


def rating_bias_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose rating is far from what their inspection history predicts."""
    return ratings.rating_bias(_listing_history(spark, data_dir))


def listing_grade_suggestions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A suggested grade for every listed business that no inspection links to, learnt from listing data alone.

    The importance of each listing feature is written to ``importances`` below ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "listing-grades")
    insp, resp = flows.inspections(spark, data_dir), flows.responses(spark, data_dir)
    edges = materialize(clusters.link_edges(insp, resp), "link-edges")
    listings = materialize(listing_grades.with_features(quality.listing_current(resp, listing_grades.FIELDS)), "listing-features")
    history = ratings.listing_visits(edges, insp, quality.listing_latest_by_id(resp))
    examples = materialize(listings.join(history.select("id", F.col("latest_grade").alias("grade")), "id"), "examples")
    model, accuracy = listing_grades.learn_listing_grades(examples)
    importances = model.featureImportances.toArray().tolist() if model else [0.0] * len(listing_grades.FEATURES)
    spark.createDataFrame(list(zip(listing_grades.FEATURES, importances)), "feature string, importance double").write.parquet(
        f"{out_dir}/importances")
    unlinked = listing_grades.suggested(model, listings.join(edges, "id", "left_anti"))
    return unlinked.drop("features").crossJoin(F.broadcast(accuracy))
