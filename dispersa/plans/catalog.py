"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``), reads the whole tables it needs and returns
a DataFrame.  Parameters use the library defaults: K = L = 4 buckets, as
many partitions as the session runs tasks, k = 5 points, seed 1234004, and the center set ``depots``.
Jobs that keep state write it under the session's shared checkpoint folder,
in a new sub-folder per call.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.operators import centers, classes, distance, diversity, neighbors, outliers, remoteness, words
from dispersa.plans import ingest, jobs
from dispersa.sources import labels, points, text
from dispersa.streaming import jobs as streams

K = 4
L = 4
SMALL_K = 5
TOP_K = 10
SEED = distance.DEFAULT_SEED
CENTER_SET = "depots"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    # As a pattern the path matches a table stored as one file and one stored as a folder of files.
    return streams.read_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema)


def _parallelism(spark: SparkSession) -> int:
    """Partitions to spread rows over: as many tasks as the session runs at once, K at least."""
    return max(K, spark.sparkContext.defaultParallelism)


def _docs(spark, folder, num_partitions=None, keep=()):
    # Only the columns a query needs go through the de-duplicating shuffle.
    return text.read_documents(_table(spark, folder, "text_lines"), num_partitions, keep=list(keep))


def _items(spark, folder):
    return labels.read_labeled_items(_table(spark, folder, "label_lines"), strict=False)


def _pickup_points(spark, folder, keep=None):
    return points.pickup_points(_table(spark, folder, "pickups"), keep=keep)


def _depots(spark, folder):
    return points.center_set(_table(spark, folder, "center_sets"), CENTER_SET, dim=2)


# --------------------------------------------------------------------------- text

def read_documents(spark, folder):
    """Documents of text_lines, one per line of each text, spread over K partitions."""
    return _docs(spark, folder, _parallelism(spark), keep=["file_path"])


def count_documents(spark, folder):
    """How many documents text_lines holds (blank lines count, copies do not)."""
    return words.count_documents(_docs(spark, folder))


def term_counts(spark, folder):
    """Occurrences of every word inside every document."""
    return words.term_counts(_docs(spark, folder))


def term_counts_by_file(spark, folder):
    """Word frequencies within each source file."""
    return words.term_counts_by_file(_docs(spark, folder, keep=["file_path"]))


def word_count(spark, folder):
    """Corpus frequency of every word, in one partially aggregated shuffle."""
    return words.word_count(_docs(spark, folder))


def word_count_salted(spark, folder):
    """Word frequencies summed first inside K hash buckets, then per word."""
    return words.word_count(_docs(spark, folder), "salted", K)


def word_count_by_partition(spark, folder):
    """Word frequencies counted inside each of K partitions, then per word."""
    return words.word_count(_docs(spark, folder), "partition", _parallelism(spark))


def count_distinct_words(spark, folder):
    """Exact vocabulary size."""
    return words.count_distinct_words(_docs(spark, folder))


def average_word_length(spark, folder):
    """Mean UTF-16 length of the distinct words, truncated and exact."""
    return words.average_word_length(_docs(spark, folder))


def top_words(spark, folder):
    """The ten most frequent words, ranked, ties in code point order."""
    return words.top_words(_docs(spark, folder), TOP_K)


def most_frequent_word(spark, folder):
    """The single most frequent word and its count."""
    return words.most_frequent_word(_docs(spark, folder))


def word_count_documents(spark, folder):
    """Word frequencies of the shared documents table, each line of a text a document."""
    return words.word_count(text.documents_from_texts(_table(spark, folder, "documents")))


def word_count_per_language(spark, folder):
    """Word frequencies of the shared documents table within each language; null is a language of its own."""
    lines = text.explode_lines(_table(spark, folder, "documents"), "text", ["lang"])
    return words.term_counts(lines, ["lang"])


def tf_idf(spark, folder):
    """Weight of every word in every document: frequent there, rare elsewhere."""
    return words.tf_idf(_docs(spark, folder))


def collocations(spark, folder):
    """Adjacent words with their count and how far it exceeds chance."""
    return words.collocations(_docs(spark, folder))


def vocabulary_over_time(spark, folder):
    """Vocabulary per load day, per week and to date, from stored daily sketches."""
    store = storage.scratch_path(spark, "vocabulary")
    jobs.load_vocabulary(_table(spark, folder, "text_lines"), store)
    return jobs.stored_vocabulary(spark, store)


def approx_distinct_words(spark, folder):
    """HyperLogLog estimate of the vocabulary size; no word is shuffled."""
    return words.approx_distinct_words(_docs(spark, folder))


def heavy_hitter_words(spark, folder):
    """Words that make up at least 0.1% of all word occurrences, with their counts."""
    return words.heavy_hitter_words(_docs(spark, folder))


def word_count_job(spark, folder):
    """The word count job: document, token and vocabulary counts and the average word length; the frequency table is stored."""
    out = storage.scratch_path(spark, "word-frequencies")
    return jobs.word_count_job(spark, [str(_parallelism(spark)), f"{folder.rstrip('/')}/text_lines.parquet", out])


def _loaded_at_windows(df: DataFrame, parts: int = 3):
    """Half-open loading windows that hold every row, also when all were loaded at once."""
    lo, hi = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / parts
    edges = [lo + step * i for i in range(parts)] + [hi + timedelta(microseconds=1)]
    return list(zip(edges[:-1], edges[1:]))


def word_count_merge(spark, folder):
    """Merges text_lines into a stored frequency table in three loading windows (newest first) plus a repeated window."""
    lines = _table(spark, folder, "text_lines")
    store = storage.scratch_path(spark, "word-count-merge")
    windows = _loaded_at_windows(lines)
    for start, end in reversed(windows):
        jobs.word_count_merge(lines, store, start, end)
    if windows:
        # Merging a window again changes nothing.
        jobs.word_count_merge(lines, store, *windows[0])
    return jobs.stored_word_counts(spark, store)


def ingest_text_lines(spark, folder):
    """Loads text_lines into a stored document table in growing and repeated runs, each line once."""
    lines = _table(spark, folder, "text_lines")
    store = storage.scratch_path(spark, "documents")
    windows = _loaded_at_windows(lines, 2)
    if windows:
        # A first run sees part of the input, a second the whole, a third repeats it.
        ingest.ingest_text_lines(lines.where(F.col("loaded_at") < F.lit(windows[0][1])), store)
    ingest.ingest_text_lines(lines, store)
    ingest.ingest_text_lines(lines, store)
    return ingest.stored_documents(spark, store)


def word_count_stream(spark, folder):
    """Word totals kept by a restartable stream over text_lines."""
    store = storage.scratch_path(spark, "word-totals")
    lines = _stream(spark, folder, "text_lines", streams.TEXT_LINES_SCHEMA)
    streams.word_count_stream(lines, store, store + "-checkpoint")
    return streams.word_totals(spark, store)


# --------------------------------------------------------------------------- classes

def read_labeled_items(spark, folder):
    """Valid items of label_lines (invalid lines are left out)."""
    return _items(spark, folder)


def invalid_label_lines(spark, folder):
    """The label lines that cannot be parsed, with the reason."""
    return labels.invalid_label_lines(_table(spark, folder, "label_lines"))


def class_count(spark, folder):
    """Items per class, summed inside K buckets of the item id first, in class order."""
    return classes.class_count(_items(spark, folder), K)


def class_count_by_partition(spark, folder):
    """Items per class, counted inside K partitions first, in class order."""
    return classes.class_count_by_partition(_items(spark, folder), _parallelism(spark))


def most_frequent_class(spark, folder):
    """The class with the most items and its count."""
    return classes.most_frequent_class(_items(spark, folder))


def top_classes(spark, folder):
    """The five classes with the most items, ranked."""
    return classes.top_classes(_items(spark, folder), SMALL_K)


def max_partition_size(spark, folder):
    """Rows in the largest of K round-robin partitions of the items."""
    return classes.max_partition_size(_items(spark, folder), _parallelism(spark))


def item_label_conflicts(spark, folder):
    """Items labeled with two or more different classes."""
    return classes.item_label_conflicts(_items(spark, folder))


def class_count_events(spark, folder):
    """Events per event type of the shared events table, in type order."""
    events = _table(spark, folder, "events").where(F.col("event_type").isNotNull())
    counts = classes.class_totals(events.select("event_type"), "event_type")
    return classes.order_by_class(counts, "event_type")


def class_count_job(spark, folder):
    """The class count job: counts in class order, with the most frequent class, the largest partition and a quarantine of invalid lines stored beside them."""
    out = storage.scratch_path(spark, "class-count")
    return jobs.class_count_job(spark, [str(_parallelism(spark)), f"{folder.rstrip('/')}/label_lines.parquet", out, "false"])


def ingest_label_lines(spark, folder):
    """Loads label_lines into a stored item table and a quarantine, each line id once, over a repeated run."""
    lines = _table(spark, folder, "label_lines")
    store = storage.scratch_path(spark, "items")
    ingest.ingest_label_lines(lines, store)
    ingest.ingest_label_lines(lines, store)
    return ingest.stored_items(spark, store)


def class_count_stream(spark, folder):
    """Class totals kept by a restartable stream over label_lines, invalid lines quarantined."""
    store = storage.scratch_path(spark, "class-totals")
    lines = _stream(spark, folder, "label_lines", streams.LABEL_LINES_SCHEMA)
    streams.class_count_stream(lines, store, store + "-quarantine", store + "-checkpoint")
    return classes.order_by_class(streams.class_totals(spark, store))


# --------------------------------------------------------------------------- point lines

def read_points(spark, folder):
    """Valid points of pickup_lines, any dimension (invalid lines are left out)."""
    return points.read_points(_table(spark, folder, "pickup_lines"), strict=False)


def invalid_point_lines(spark, folder):
    """The point lines that cannot be used, with the reason."""
    return points.invalid_point_lines(_table(spark, folder, "pickup_lines"))


def ingest_point_lines(spark, folder):
    """Loads pickup_lines into a stored point table and a quarantine, each line id once, over a repeated run."""
    lines = _table(spark, folder, "pickup_lines")
    store = storage.scratch_path(spark, "points")
    ingest.ingest_point_lines(lines, store)
    ingest.ingest_point_lines(lines, store)
    return ingest.stored_points(spark, store)


# --------------------------------------------------------------------------- pickups

def upsert_pickups(spark, folder):
    """Current pickups after merging the feed in loading windows, newest first, with one window merged twice."""
    rows = _table(spark, folder, "pickups")
    store = storage.scratch_path(spark, "current-pickups")
    windows = _loaded_at_windows(rows)
    # Newest window first, so older versions arrive after newer ones.
    for i, (start, end) in reversed(list(enumerate(windows))):
        batch = rows.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        ingest.merge_pickups(batch, store, f"window-{i}")
    if windows:
        start, end = windows[0]
        ingest.merge_pickups(rows.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))),
                             store, "window-0")
    return ingest.current_pickup_table(spark, store)


def pickups_stream_upsert(spark, folder):
    """Current pickups kept by a restartable stream over the feed."""
    store = storage.scratch_path(spark, "current-pickups-stream")
    rows = _stream(spark, folder, "pickups", ingest.PICKUP_SCHEMA)
    streams.pickups_stream_upsert(rows, store, store + "-checkpoint")
    return ingest.current_pickup_table(spark, store)


def invalid_pickups(spark, folder):
    """Current pickups no point job can use, with the reason."""
    return points.invalid_pickups(_table(spark, folder, "pickups"))


def count_points(spark, folder):
    """How many pickup points there are."""
    return distance.count_points(_pickup_points(spark, folder))


def count_distinct_points(spark, folder):
    """Pickup points, distinct locations and unordered pairs."""
    return distance.count_distinct_points(_pickup_points(spark, folder))


def pairwise_distances(spark, folder):
    """The distance of every unordered pair of pickup points."""
    return distance.pairwise_distances(_pickup_points(spark, folder), 2)


def pairwise_distance_histogram(spark, folder):
    """Pairs of pickup points per distance band: the distribution behind their average distance."""
    return distance.pairwise_distance_histogram(_pickup_points(spark, folder), dim=2)


def average_pairwise_distance(spark, folder):
    """Exact mean distance over all unordered pairs of pickup points."""
    return distance.average_pairwise_distance(_pickup_points(spark, folder), 2)


def approx_average_pairwise_distance(spark, folder):
    """Mean pairwise distance estimated from a seeded uniform sample of pickup points."""
    return distance.approx_average_pairwise_distance(_pickup_points(spark, folder), seed=SEED, dim=2)


def nearest_neighbor_distance(spark, folder):
    """Each pickup point's distance to the nearest other one, however far away."""
    return neighbors.nearest_other_point(_pickup_points(spark, folder))


def mean_distance_per_point(spark, folder):
    """Each pickup point's mean distance to all others, within 1%, to tell central pickups from remote ones."""
    return remoteness.mean_distance_per_point(_pickup_points(spark, folder))


def cross_distances(spark, folder):
    """The distance from every pickup point to every depot."""
    return distance.cross_distances(_pickup_points(spark, folder), _depots(spark, folder), 2)


def distance_to_centers(spark, folder):
    """Each pickup point's distance to its nearest depot."""
    return distance.distance_to_centers(_pickup_points(spark, folder), _depots(spark, folder), 2)


def nearest_center(spark, folder):
    """Each pickup point's nearest depot, ties to the smaller id."""
    return distance.nearest_center(_pickup_points(spark, folder), _depots(spark, folder), 2)


def pickups_per_depot(spark, folder):
    """Points served by each depot and the farthest of them."""
    return distance.points_per_center(_pickup_points(spark, folder), _depots(spark, folder), 2)


def pickups_per_base(spark, folder):
    """Current pickup points per dispatch base (exact, case kept, null a base of its own), in base order."""
    pts = _pickup_points(spark, folder, ["base_code"])
    return classes.order_by_class(classes.class_totals(pts, "base_code"), "base_code")


def diameter_per_base(spark, folder):
    """Exact diameter of each dispatch base's pickup points, with the pair reaching it."""
    return diversity.diameter_per_group(_pickup_points(spark, folder, ["base_code"]), "base_code")


def diameter_exact(spark, folder):
    """The largest distance between two pickup points and that pair."""
    return diversity.diameter_exact(_pickup_points(spark, folder), 2)


def sample_points(spark, folder):
    """Five pickup points drawn uniformly without replacement, by seed."""
    return distance.sample_points(_pickup_points(spark, folder), SMALL_K, SEED)


def diameter_sampled(spark, folder):
    """Diameter estimate: the largest distance from five sampled points to any point."""
    return distance.sampled_diameter(_pickup_points(spark, folder), SMALL_K, SEED, 2)


def diameter_k_center(spark, folder):
    """Diameter estimate: the diameter of five farthest-first centers."""
    return diversity.diameter_of_centers(_pickup_points(spark, folder), SMALL_K, 2)


def k_center(spark, folder):
    """Five farthest-first centers of the pickup points with their radii."""
    return centers.k_center(_pickup_points(spark, folder), SMALL_K, dim=2)


def k_center_radius(spark, folder):
    """Covering radius of the five farthest-first centers."""
    return centers.k_center_radius(_pickup_points(spark, folder), SMALL_K, dim=2)


def k_center_with_outliers(spark, folder):
    """Five centers close to all but a hundredth of the pickup points, so that stray locations take up none."""
    return outliers.k_center_with_outliers(_pickup_points(spark, folder), SMALL_K)


def k_center_per_group(spark, folder):
    """Five farthest-first centers inside each dispatch base."""
    return centers.k_center_per_group(_pickup_points(spark, folder, ["base_code"]), SMALL_K, "base_code", 2)


def coreset(spark, folder):
    """Five farthest-first points inside each of four id buckets."""
    return centers.coreset(_pickup_points(spark, folder), SMALL_K, L, 2)


def k_center_hashed_buckets(spark, folder):
    """Five farthest-first points inside each of four buckets by a hash of the id, which a point never leaves."""
    digest = F.substring(F.md5(F.col("point_id").cast("string")), 1, 8)
    bucket = F.pmod(F.conv(digest, 16, 10).cast("long"), F.lit(L))
    return centers.coreset(_pickup_points(spark, folder), SMALL_K, L, 2, bucket)


def k_center_from_coreset(spark, folder):
    """Farthest-first centers of the four-bucket coreset, with the covering radius over all points."""
    return centers.k_center_from_coreset(_pickup_points(spark, folder), SMALL_K, L, 2)


def diverse_matching(spark, folder):
    """Five pickup points chosen by greedy farthest-pair matching."""
    return diversity.diverse_matching(_pickup_points(spark, folder), SMALL_K, 2)


def maximize_diversity(spark, folder):
    """Five diverse pickup points: greedy matching on the four-bucket coreset."""
    return diversity.maximize_diversity(_pickup_points(spark, folder), SMALL_K, L, 2).select("rank", "point_id")


def diameter_job(spark, folder):
    """The diameter job: exact, sampled and k-center diameters side by side."""
    return jobs.diameter_job(spark, [str(SMALL_K), f"{folder.rstrip('/')}/pickups.parquet"])


def diversity_job(spark, folder):
    """The diversity job: five points through a stored four-bucket coreset, with their average distance."""
    return jobs.diversity_job(spark, [str(SMALL_K), str(L), f"{folder.rstrip('/')}/pickups.parquet"])


def k_center_stream(spark, folder):
    """Five centers kept in bounded memory by a restartable stream over the feed."""
    store = storage.scratch_path(spark, "center-summary")
    rows = _stream(spark, folder, "pickups", ingest.PICKUP_SCHEMA)
    streams.k_center_stream(rows, store, store + "-checkpoint", SMALL_K)
    return streams.stream_centers(spark, store, SMALL_K)


def diversity_stream(spark, folder):
    """A diverse five-point subset of everything a restartable stream over the feed has seen."""
    store = storage.scratch_path(spark, "coreset-summary")
    rows = _stream(spark, folder, "pickups", ingest.PICKUP_SCHEMA)
    streams.diversity_stream(rows, store, store + "-checkpoint", SMALL_K, L)
    return streams.stream_diverse_subset(spark, store, SMALL_K)


# --------------------------------------------------------------------------- stored vectors

def invalid_feature_vectors(spark, folder):
    """Feature vectors point jobs must skip, with the reason."""
    return points.invalid_feature_vectors(_table(spark, folder, "feature_vectors"))


def refine_centers(spark, folder):
    """The given centers of every vector collection after ten moves to the mean of their vectors."""
    pts = points.feature_points(_table(spark, folder, "feature_vectors"))
    given = _table(spark, folder, "center_sets").select(
        F.col("center_set").alias("collection"), "center_id", F.col("v").cast("array<double>").alias("v"))
    return centers.refine_centers(pts, given, "collection")


def diversity_per_collection(spark, folder):
    """Five diverse vectors inside each feature vector collection."""
    pts = points.feature_points(_table(spark, folder, "feature_vectors"))
    return diversity.maximize_diversity(pts, SMALL_K, L, group_cols=["collection"])


def diversity_embeddings(spark, folder):
    """Five diverse embedding vectors through a four-bucket coreset, with their average distance."""
    pts = points.embedding_points(_table(spark, folder, "embeddings"))
    return diversity.maximize_diversity(pts, SMALL_K, L)
