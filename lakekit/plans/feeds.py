"""Analytics over the landed feed pages and genre documents.

A page file's **ingestion date** is the date in its path segment ``RAW/TMDB/JSON/YYYY/M/D/``; files that land
late still belong to the day in their path, and undated (backfill) files are left out of per-day reports. A
**feed element** is one ``results`` entry of a page with a non-NULL film id.

A dozen hot films recur on many pages of every day. Per-film work is done by aggregations, whose map-side
phase collapses a hot film's repeats before the shuffle; windows only run over already-aggregated per-film,
per-day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.lineage import path_date, path_date_parts
from lakekit.functions.typing import hours_since_midnight, parse_date, utc_day
from lakekit.operators.joins import join_lookup
from lakekit.operators.ranking import preview
from lakekit.operators.sequence import with_neighbors
from lakekit.plans.films import FOCUS_GENRES, is_focus
from lakekit.plans.trusted import FILM_FIELD_NAMES, feed_elements
from lakekit.sources.sinks import stored

FEEDS = ("popular", "now_playing")


def elements(pages: DataFrame, keep: tuple[str, ...] = ("source_file", "page", "fetched_at"),
             fields: list[str] | None = None) -> DataFrame:
    """Feed elements with a non-NULL id, with their file's columns and its ingestion date (NULL if undated).

    ``fields`` names the element fields needed (all by default); only those are read from the scan.
    """
    wanted = fields or FILM_FIELD_NAMES
    if "id" not in wanted:
        wanted = ["id", *wanted]
    return (
        feed_elements(pages, list(keep), wanted)
        .where(F.col("id").isNotNull())
        .withColumn("ingest_date", path_date("source_file"))
    )


def dated_elements(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    return elements(pages, fields=fields).where(F.col("ingest_date").isNotNull())


def film_daily_readings(pages: DataFrame) -> DataFrame:
    """One reading per film and ingestion day: appearances and the greatest popularity, votes and rating."""
    return dated_elements(pages, ["popularity", "vote_count", "vote_average"]).groupBy("id", "ingest_date").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.max("popularity").alias("popularity"),
        F.max("vote_count").alias("vote_count"),
        F.max("vote_average").alias("vote_average"),
    )


def popularity_movers(daily: DataFrame) -> DataFrame:
    """Change of each film's popularity from its previous ingestion day (gaps allowed; first day gives no row)."""
    step = with_neighbors(daily.select("id", "ingest_date", "popularity"), ["id"], ["ingest_date"], F.trunc("ingest_date", "month"),
                          ["popularity"])
    prev = F.col("prev.popularity")
    return step.where(F.col("prev").isNotNull()).select(
        "id", "ingest_date", F.col("prev.ingest_date").alias("prev_date"), "popularity",
        prev.alias("prev_popularity"), (F.col("popularity") - prev).alias("change"),
        F.when(prev != 0, F.col("popularity") / prev).alias("ratio"),
    )


def new_films_per_day(pages: DataFrame) -> DataFrame:
    """Per ingestion day: distinct films, films seen for the first time that day, and returning films."""
    seen = dated_elements(pages, ["id"]).select("id", "ingest_date").distinct()
    first = seen.groupBy("id").agg(F.min("ingest_date").alias("first_date"))
    return seen.join(first, "id").groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("films"),
        F.count(F.when(F.col("ingest_date") == F.col("first_date"), 1)).alias("new_films"),
    ).withColumn("returning_films", F.col("films") - F.col("new_films"))


def feed_overlap(popular: DataFrame, now_playing: DataFrame) -> DataFrame:
    """Per ingestion day: distinct films in each feed and in both."""
    p = dated_elements(popular, ["id"]).select("ingest_date", "id").distinct().withColumn("in_p", F.lit(1))
    n = dated_elements(now_playing, ["id"]).select("ingest_date", "id").distinct().withColumn("in_n", F.lit(1))
    both = p.join(n, ["ingest_date", "id"], "full")
    return both.groupBy("ingest_date").agg(
        F.count("in_p").alias("popular_films"),
        F.count("in_n").alias("now_playing_films"),
        F.count(F.when(F.col("in_p").isNotNull() & F.col("in_n").isNotNull(), 1)).alias("both_films"),
    )


def now_playing_window_check(pages: DataFrame) -> DataFrame:
    """Per now-playing page file: entries with a release date inside, outside or unknown against the claimed window.

    Counted with array functions on each page row, so the job reads only the release dates and the window.
    """
    lo, hi = parse_date(F.col("dates.minimum")), parse_date(F.col("dates.maximum"))
    dates = F.transform(F.col("results.release_date"), parse_date)
    known = lo.isNotNull() & hi.isNotNull()
    entries = F.coalesce(F.array_size(F.col("results.release_date")), F.lit(0))
    inside = F.coalesce(F.array_size(F.filter(dates, lambda d: known & d.isNotNull() & (d >= lo) & (d <= hi))), F.lit(0))
    outside = F.coalesce(F.array_size(F.filter(dates, lambda d: known & d.isNotNull() & ((d < lo) | (d > hi)))), F.lit(0))
    per_file = pages.select("source_file", entries.alias("e"), inside.alias("i"), outside.alias("o"))
    return per_file.groupBy("source_file").agg(
        F.sum("e").cast("bigint").alias("entries"),
        F.sum("i").cast("bigint").alias("in_window"),
        F.sum("o").cast("bigint").alias("outside"),
        (F.sum("e") - F.sum("i") - F.sum("o")).cast("bigint").alias("unknown"),
    )


def page_repeats(pages: DataFrame) -> DataFrame:
    """Films listed two or more times in one day's pages, with pages and distinct readings involved."""
    reading = F.struct("popularity", "vote_count", "vote_average")
    return dated_elements(pages, ["popularity", "vote_count", "vote_average"]).groupBy("ingest_date", "id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("page").alias("pages"),
        F.count_distinct(reading).alias("readings"),
    ).where(F.col("appearances") >= 2)


def page_completeness(pages: DataFrame, feed: str) -> DataFrame:
    """Per ingestion day of one feed: files, distinct pages, highest page, reported total and gaps."""
    files = pages.select("page", "total_pages", "results", path_date("source_file").alias("ingest_date")).where(
        F.col("ingest_date").isNotNull()
    )
    # Every page of a day is at most its highest page, so the pages from 1 to the highest are those >= 1.
    return files.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("page").alias("pages"),
        F.max("page").alias("max_page"),
        F.max("total_pages").alias("reported_total_pages"),
        F.count_distinct(F.when(F.col("page") >= 1, F.col("page"))).alias("low_pages"),
        F.count(F.when(F.col("results").isNull() | (F.size("results") == 0), 1)).alias("empty_files"),
    ).select(
        F.lit(feed).alias("feed"), "ingest_date", "files", "pages", "max_page", "reported_total_pages",
        (F.col("max_page") - F.col("low_pages")).cast("bigint").alias("missing_below_max"),
        "empty_files",
    )


def language_share_by_day(pages: DataFrame) -> DataFrame:
    """Per ingestion day and original language: distinct films and their share of the day's films."""
    e = dated_elements(pages, ["original_language"])
    per_lang = e.groupBy("ingest_date", F.col("original_language").alias("language")).agg(
        F.count_distinct("id").alias("films")
    )
    per_day = e.groupBy("ingest_date").agg(F.count_distinct("id").alias("day_films"))
    return per_lang.join(per_day, "ingest_date").select(
        "ingest_date", "language", "films", (F.col("films") / F.col("day_films")).alias("share")
    )


# Entries per page of the popular feed, used to turn (page, slot) into one position.
PAGE_SIZE = 20


def feed_rank_drift(pages: DataFrame) -> DataFrame:
    """Each film's best position in a day's popular pages against its previous ingestion day.

    A film's position on a page is ``(page - 1) * 20 + slot`` (slot counted from 1 within the page's results);
    its daily position is the best (smallest) one. ``change`` is today's minus the previous day's position, so
    a negative change is a climb. The previous day comes from the range-sliced neighbour operator, so a film
    present on every day does not put its whole history in one task.
    """
    zipped = F.arrays_zip(F.col("results.id").alias("id"))
    slots = pages.select("source_file", "page", F.posexplode(zipped).alias("slot", "e")).select(
        path_date("source_file").alias("ingest_date"), F.col("e.id").alias("id"),
        ((F.col("page") - 1) * PAGE_SIZE + F.col("slot") + 1).alias("position"),
    ).where(F.col("id").isNotNull() & F.col("ingest_date").isNotNull())
    daily = slots.groupBy("id", "ingest_date").agg(F.min("position").alias("position"))
    return with_neighbors(daily, ["id"], ["ingest_date"], F.trunc("ingest_date", "month"), ["position"]).select(
        "id", "ingest_date", "position",
        F.col("prev.ingest_date").alias("prev_date"), F.col("prev.position").alias("prev_position"),
        (F.col("position") - F.col("prev.position")).alias("change"),
    )


# -- current reading and vote history -----------------------------------------------------------------------

_CURRENT_ORDER = ["fetched_at", "source_file", "popularity", "vote_count", "vote_average", "title"]
CURRENT_COLUMNS = ["id", "title", "popularity", "vote_count", "vote_average", "release_date", "fetched_at",
                   "source_file"]


def readings(pages: DataFrame) -> DataFrame:
    """Every feed element with a non-NULL id and its file's ``fetched_at`` and ``source_file``."""
    fields = [c for c in CURRENT_COLUMNS if c in FILM_FIELD_NAMES]
    return elements(pages, ("source_file", "fetched_at"), fields).select(*CURRENT_COLUMNS)


def latest_readings(rows: DataFrame) -> DataFrame:
    """Per film, the reading with the latest ``fetched_at``; ties by greatest source file, popularity, votes,
    rating and title.

    The choice is a ``max`` over a struct, which is associative, commutative and idempotent: merging batches
    in any order, or merging one twice, gives the same table.
    """
    best = F.max(F.struct(*_CURRENT_ORDER, "release_date")).alias("best")
    return rows.groupBy("id").agg(best).select("id", *[F.col(f"best.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of readings into the current table: known films are updated, new films inserted."""
    rows = readings(batch) if "results" in batch.columns else batch
    if current is None:
        return latest_readings(rows)
    return latest_readings(current.select(*CURRENT_COLUMNS).unionByName(rows.select(*CURRENT_COLUMNS)))


def film_vote_history(rows: DataFrame, one_day: bool = False) -> DataFrame:
    """A validity-dated history of each film's ``(vote_count, vote_average)``: a new version at every change.

    ``rows`` holds ``id``, ``fetched_at``, ``vote_count`` and ``vote_average``. The previous and next readings of a
    film are found with :func:`~lakekit.operators.sequence.with_neighbors`, which splits a film read on many pages over
    several tasks, a day in each. Rows that hold hardly more than ``one_day`` need no splitting: they are shuffled and
    sorted by film once, for both steps. A reading that repeats another of the same instant follows it unchanged.
    """
    order = ["fetched_at", "vote_count", "vote_average"]
    r = rows.select("id", *order).where(F.col("id").isNotNull())
    days = None if one_day else F.date_trunc("day", "fetched_at")
    step = with_neighbors(r, ["id"], order, days)
    changed = F.col("prev").isNull() | ~(
        F.col("prev.vote_count").eqNullSafe(F.col("vote_count")) & F.col("prev.vote_average").eqNullSafe(F.col("vote_average"))
    )
    starts = step.where(changed).select("id", *order)
    return with_neighbors(starts, ["id"], order, days).select(
        "id", "vote_count", "vote_average", F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"), F.col("next").isNull().alias("is_current"),
    )


def apply_vote_batch(history: DataFrame | None, batch: DataFrame, one_day: bool = False) -> DataFrame:
    """Apply a batch of readings (``id``, ``fetched_at``, ``vote_count``, ``vote_average``) to a vote history.

    A version stands for its whole run of equal readings, so its first reading is all the history needs to
    keep: the new history is the history of the version starts plus the batch. Batches must arrive in
    ``fetched_at`` order (each day's landed files after the previous day's); the open version of a film is
    closed when the batch brings a different reading. ``one_day`` tells that ``history`` holds only open versions and
    ``batch`` a single day, see :func:`film_vote_history`.
    """
    readings_ = batch.select("id", "fetched_at", "vote_count", "vote_average")
    if history is not None:
        readings_ = history.select(
            "id", F.col("valid_from").alias("fetched_at"), "vote_count", "vote_average"
        ).unionByName(readings_)
    return film_vote_history(readings_, one_day)


def vote_history_by_day(readings_: DataFrame, path: str) -> DataFrame:
    """:func:`film_vote_history` of readings that are applied one UTC day after the other, kept in folders under ``path``.

    A day can only close a film's open version, so closed ones are written once and not read again until the end.
    """
    spark, schema = readings_.sparkSession, film_vote_history(readings_).schema
    rows = stored(readings_.select("id", "fetched_at", "vote_count", "vote_average", utc_day("fetched_at").alias("_day"))
                  .repartitionByRange("fetched_at"), "days")
    current = None
    for (day,) in rows.where("_day IS NOT NULL").select("_day").distinct().orderBy("_day").collect():
        folder = f"{path}/day={day}"
        batch = rows.where(F.col("_day") == F.lit(day))
        apply_vote_batch(current, batch, one_day=True).write.partitionBy("is_current").parquet(folder)
        current = spark.read.schema(schema).parquet(folder).where("is_current")
    if current is None:
        return spark.createDataFrame([], schema)
    closed = spark.read.schema(schema).parquet(path).where("NOT is_current").select(*schema.names)
    return closed.unionByName(current)


# -- per-day focus share -----------------------------------------------------------------------------------

def focus_share_by_day(popular_rows: DataFrame, lookup: DataFrame, n: int = 100, focus=FOCUS_GENRES) -> DataFrame:
    """Per ingestion day, the share of focus-genre films among that day's ``n`` most popular films.

    ``popular_rows`` are TRUSTED popular rows. The per-day ranking runs over one row per film and day, and
    only the best ``n`` per day are kept before the final count.
    """
    dated = popular_rows.withColumn("ingest_date", path_date("source_file")).where(F.col("ingest_date").isNotNull())
    named = join_lookup(dated, lookup, "genre_id")
    per_film = named.groupBy("ingest_date", "id").agg(
        F.max("popularity").alias("popularity"), F.collect_set("genre_name").alias("genres")
    )
    w = Window.partitionBy("ingest_date").orderBy(F.col("popularity").desc_nulls_last(), F.col("id").asc())
    top = per_film.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    counted = top.groupBy("ingest_date").agg(
        F.count(F.when(is_focus(F.col("genres"), focus), 1)).alias("focus_films"),
        F.count(F.when(~is_focus(F.col("genres"), focus), 1)).alias("other_films"),
    )
    return counted.withColumn(
        "focus_share", F.col("focus_films") / (F.col("focus_films") + F.col("other_films"))
    )


# -- file arrival ------------------------------------------------------------------------------------------

def late_files_report(pages: DataFrame, feed: str) -> DataFrame:
    """Per path date of one feed: files, files fetched after their path's UTC day, and the longest delay."""
    files = pages.select("fetched_at", path_date("source_file").alias("path_date")).where(
        F.col("path_date").isNotNull()
    )
    return files.groupBy("path_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(utc_day("fetched_at") > F.col("path_date"), 1)).alias("late_files"),
        F.max(hours_since_midnight("fetched_at", "path_date")).alias("max_delay_hours"),
    ).select(F.lit(feed).alias("feed"), "path_date", "files", "late_files", "max_delay_hours")


def batch_date(files: DataFrame, table_name: str) -> DataFrame:
    """The earliest ingestion date among a landed table's dated file paths, compared as (year, month, day)."""
    y, m, d = path_date_parts("source_file")
    first = files.select(F.struct(y.alias("y"), m.alias("m"), d.alias("d")).alias("p")).where(
        F.col("p.y").isNotNull()
    ).agg(F.min("p").alias("p"))
    return first.select(
        F.lit(table_name).alias("table_name"),
        F.col("p.y").alias("ano_raw"), F.col("p.m").alias("mes_raw"), F.col("p.d").alias("dia_raw"),
    )


# -- genre ids and documents -------------------------------------------------------------------------------

def unknown_genre_ids(pages: DataFrame, genre_docs: DataFrame, feed: str) -> DataFrame:
    """Genre ids used by one feed's elements that no genre document defines, with entries and films."""
    known = genre_docs.select(F.explode("genres").alias("g")).select(F.col("g.id").alias("genre_id")).where(
        F.col("genre_id").isNotNull()
    ).distinct()
    used = feed_elements(pages, [], ["id", "genre_ids"]).select(
        "id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")
    ).where(F.col("genre_id").isNotNull())
    unknown = join_lookup(used, known, "genre_id", "left_anti")
    return unknown.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("id").alias("films")
    ).select(F.lit(feed).alias("feed"), "genre_id", "entries", "films")


def genre_lookup_changes(genre_docs: DataFrame) -> DataFrame:
    """Genres added, removed or renamed between each genre document and the one before it.

    Documents are ordered by ``fetched_at`` then ``source_file``; each is paired with the one before it.
    """
    docs = with_neighbors(genre_docs.select("source_file", "fetched_at"), [], ["fetched_at", "source_file"],
                          F.date_trunc("month", "fetched_at"))
    seq = docs.where(F.col("prev").isNotNull()).select(
        "source_file", "fetched_at", F.col("prev.source_file").alias("prev_file")
    )
    entries = genre_docs.select("source_file", F.explode("genres").alias("g")).select(
        "source_file", F.col("g.id").alias("genre_id"), F.col("g.name").alias("name")
    ).where(F.col("genre_id").isNotNull()).groupBy("source_file", "genre_id").agg(F.max("name").alias("name"))
    new = seq.join(entries, "source_file").select("source_file", "genre_id", F.col("name").alias("new_name"))
    old = seq.join(entries.withColumnRenamed("source_file", "prev_file"), "prev_file").select(
        "source_file", "genre_id", F.col("name").alias("old_name"), F.lit(True).alias("in_old")
    )
    both = new.withColumn("in_new", F.lit(True)).join(old, ["source_file", "genre_id"], "full")
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).join(
        seq.select("source_file", "fetched_at"), "source_file"
    ).select("source_file", "fetched_at", "genre_id", "change", "old_name", "new_name")


# -- feed rows against credit rows -------------------------------------------------------------------------

def film_titles(popular_rows: DataFrame) -> DataFrame:
    """Distinct ``(id, title)`` of TRUSTED popular rows with a title."""
    return popular_rows.select("id", "title").where(F.col("title").isNotNull()).distinct()


# White space trimmed from titles before a loose comparison: ASCII white space and the Unicode space
# characters (no-break, en/em and other fixed-width spaces, line and paragraph separators, ideographic space).
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _loose(c: Column) -> Column:
    """A title compared loosely: surrounding white space trimmed, then Unicode lower case."""
    return F.lower(F.trim(c, F.lit(WHITE_SPACE)))


def title_match_report(popular_rows: DataFrame, credit_titles: DataFrame) -> DataFrame:
    """Per popular film: exact and loose title matches against credited movie titles, and namesake ids hit.

    ``credit_titles`` holds distinct ``(tituloPrincipal, credit_id)`` of TRUSTED movie rows. Both sides are
    reduced to distinct titles before any join. Ids are counted per title, before the join; only those that carry
    several titles can meet a film twice, and are looked at one by one for the films that have several titles too.
    """
    base = popular_rows.select("id", "title").distinct()
    films = base.groupBy("id").agg(F.max("title").alias("title"))
    titles = base.where(F.col("title").isNotNull())
    several = credit_titles.groupBy("credit_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("credit_id")
    per_title = credit_titles.groupBy(F.col("tituloPrincipal").alias("title")).agg(F.count("credit_id").alias("ids"))
    renamed = titles.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    met = titles.join(renamed, "id").join(
        credit_titles.join(several, "credit_id").withColumnRenamed("tituloPrincipal", "title"), "title"
    ).groupBy("id", "credit_id").agg((F.count(F.lit(1)) - 1).alias("again")).where("again > 0")
    exact = titles.join(per_title, "title").select("id", "ids").unionByName(
        met.select("id", (-F.col("again")).alias("ids"))
    ).groupBy("id").agg(F.sum("ids").alias("namesake_ids"))
    loose_keys = credit_titles.select(_loose(F.col("tituloPrincipal")).alias("k")).distinct()
    loose = titles.select("id", _loose(F.col("title")).alias("k")).join(loose_keys, "k").select("id").distinct().withColumn(
        "loose_match", F.lit(True)
    )
    return films.join(exact, "id", "left").join(loose, "id", "left").select(
        "id", "title",
        F.col("namesake_ids").isNotNull().alias("exact_match"),
        F.coalesce("loose_match", F.lit(False)).alias("loose_match"),
        F.coalesce("namesake_ids", F.lit(0)).cast("bigint").alias("namesake_ids"),
    )


def film_credit_crosswalk(popular: DataFrame, credits: DataFrame) -> DataFrame:
    """Per film, the credited title with the same title and release year, if there is exactly one.

    ``popular`` has ``id``, ``title`` and ``release_date`` of TRUSTED popular rows; ``credits`` has ``credit_id``,
    ``title``, ``year`` and ``runtime`` of the credits that give TRUSTED rows. ``candidates`` counts the ids that
    agree; with several the film stays unlinked. ``runtime`` is the linked id's greatest.
    """
    films = popular.where("id is not null")
    readings = films.select("id", "title", F.year("release_date").alias("year")).distinct()
    agreeing = readings.join(credits.select("credit_id", "title", "year").distinct(), ["title", "year"])
    counted = agreeing.groupBy("id").agg(F.count_distinct("credit_id").alias("candidates"), F.min("credit_id").alias("credit_id"))
    linked = films.select("id").distinct().join(counted, "id", "left").select(
        "id", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("credit_id")).alias("credit_id"))
    runtimes = credits.groupBy("credit_id").agg(F.max("runtime").alias("runtime"))
    return linked.join(runtimes, "credit_id", "left").select("id", "candidates", "credit_id", "runtime")


def rating_consistency(popular_rows: DataFrame, credit_ratings: DataFrame) -> DataFrame:
    """Per (film, credited title sharing its exact title): the feed rating against the CSV rating.

    ``credit_ratings`` holds per credit id its title(s) and greatest ``notaMedia`` over TRUSTED movie rows.
    """
    feed = popular_rows.where("id IS NOT NULL").groupBy(F.col("id").alias("film_id")).agg(
        F.max("vote_average").alias("feed_rating"), F.collect_set("title").alias("titles"))
    csv = credit_ratings.where("credit_id IS NOT NULL").groupBy("credit_id").agg(
        F.max("notaMedia").alias("csv_rating"), F.collect_set("tituloPrincipal").alias("credit_titles"))
    films = feed.withColumn("title", F.explode("titles"))
    credits = csv.withColumn("title", F.explode("credit_titles"))
    # A film and an id that share several titles meet at each of them; the pair is kept at the least.
    once = (F.size("titles") == 1) | (F.size("credit_titles") == 1) | (
        F.col("title") == F.array_min(F.array_intersect("titles", "credit_titles")))
    return films.join(credits, "title").where(once).select(
        "film_id", "credit_id", "feed_rating", "csv_rating", (F.col("feed_rating") - F.col("csv_rating")).alias("diff")
    )


def title_join_fanout(popular_rows: DataFrame, movie_title_rows: DataFrame) -> DataFrame:
    """Per title present on both sides of the exact title join: rows on each side, pairs and runtimes.

    ``movie_title_rows`` holds per TRUSTED-movies title its row count and distinct non-NULL runtimes. Both
    sides are aggregated per title before they meet, so the join never materialises the pairs it counts.
    """
    left = popular_rows.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("popular_rows"))
    return left.join(movie_title_rows, left.title == movie_title_rows.tituloPrincipal).select(
        "title", "popular_rows", "movies_rows", (F.col("popular_rows") * F.col("movies_rows")).alias("pairs"), "runtimes"
    )


def preview_rows(popular_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` TRUSTED popular rows by popularity (descending), then id, genre id and file."""
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc_nulls_last(),
             F.col("genre_id").asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    return preview(popular_rows.select("id", "title", "genre_id", "popularity", "source_file"), order, n).select(
        F.col("row_number").cast("int"), "id", "title", "genre_id", "popularity", "source_file"
    )


def unify_sources(movies: DataFrame, series: DataFrame, popular: DataFrame, now_playing: DataFrame,
                  lookup: DataFrame) -> DataFrame:
    """CSV credits and both feeds under one schema: distinct source, id, title, year, genre, rating, votes."""
    def credit(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.col("id").alias("source_id"), F.col("tituloPrincipal").alias("title"),
            F.col("anoLancamento").alias("year"), F.col("genero").alias("genre"),
            F.col("notaMedia").alias("rating"), F.col("numeroVotos").alias("votes"),
        )

    def feed(df: DataFrame, source: str) -> DataFrame:
        return join_lookup(df, lookup, "genre_id").select(
            F.lit(source).alias("source"), F.col("id").cast("string").alias("source_id"), "title",
            F.year("release_date").alias("year"), F.col("genre_name").alias("genre"),
            F.col("vote_average").alias("rating"), F.col("vote_count").alias("votes"),
        )

    return (
        credit(movies, "movies_csv")
        .unionByName(credit(series, "series_csv"))
        .unionByName(feed(popular, "popular_api"))
        .unionByName(feed(now_playing, "now_playing_api"))
        .distinct()
    )
