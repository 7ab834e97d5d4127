"""The vendor corpus: one JSON object per shard, ``{package: {cve_id: {"fixed_version": v}}}``.

The data sits in the keys, so a body is read as a map of package to raw JSON text and
each package value again as a map of CVE key to raw JSON text. Spark's JSON reader keeps
repeated keys in document order, which matters because one package can appear twice in
a body. Everything stays JVM-side; a shard is one row, so shards parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.functions import short_md5
from vulnstate.schemas import SOURCE_CORPUS

MAP_OF_TEXT = "map<string,string>"


#: Put before text values that begin like an object, so that they don't read as one.
TEXT_MARK = "\x02"


def body_is_object(body) -> "F.Column":
    """True when a corpus body is exactly one JSON object, with nothing after it."""
    inside = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{MAP_OF_TEXT}>")
    return F.coalesce((F.size(inside) == 1) & F.get(inside, F.lit(0)).isNotNull(), F.lit(False))


def mark_text_values(body) -> "F.Column":
    """``body`` with a mark in text values such as ``"{...}"``, which Spark's reader gives like objects."""
    return F.regexp_replace(body, r'(:\s*")(\s*\{)', r"$1\\u0002$2")


def unmarked(value) -> "F.Column":
    """A value as it was in the body."""
    return F.replace(F.replace(value, F.lit(TEXT_MARK), F.lit("")), F.lit(r"\u0002"), F.lit(""))


def flatten_bodies(bodies: DataFrame) -> DataFrame:
    """One row per (package entry, CVE entry) of each body, in document order.

    Input columns: ``fetch_id, shard_no, fetched_at, body``. Output adds ``pkg_pos``,
    ``package``, ``package_is_object``, ``package_value`` (only of those that are no object),
    ``cve_pos``, ``cve_key`` and ``cve_value`` (raw JSON text, or the bare text of a string value). A package whose value is not an object, or
    an object with no entries, gives one row with NULL CVE columns. Unparseable bodies
    give no rows.
    """
    # Bodies are few and large and parsing them is CPU-bound, so they are spread over all
    # cores first; a file split can otherwise hand many bodies to one task. Each is cut at its
    # top-level members, which are spread again: what they hold is parsed in many tasks, also
    # where a whole dump came as one body.
    cores = max(bodies.sparkSession.sparkContext.defaultParallelism, 1)
    members = bodies.repartition(cores).select(
        "fetch_id",
        "shard_no",
        "fetched_at",
        F.posexplode(F.from_json(mark_text_values("body"), MAP_OF_TEXT)).alias("pkg_pos", "package", "package_value"),
    )
    packages = members.repartition(cores, "fetch_id", "pkg_pos").withColumn("package_map", F.from_json("package_value", MAP_OF_TEXT))
    return packages.select(
        "fetch_id",
        "shard_no",
        "fetched_at",
        "pkg_pos",
        "package",
        F.col("package_map").isNotNull().alias("package_is_object"),
        F.when(F.col("package_map").isNull(), F.col("package_value")).alias("package_value"),
        F.posexplode_outer("package_map").alias("cve_pos", "cve_key", "cve_value"),
    )


def corpus_observations(flat: DataFrame) -> DataFrame:
    """Observations from flattened rows: object packages and keys starting with ``CVE-``.

    ``fixed_version`` is the value's ``fixed_version`` member when the value is an object
    and that member is a string; a non-empty version sets ``status='fixed'`` and
    ``fix_available=true``, otherwise both are NULL. Keys are kept verbatim.
    """
    # The text may come from a member of another one, so the member itself is looked at.
    member = F.try_element_at(F.from_json("cve_value", "map<string,variant>"), F.lit("fixed_version"))
    version = F.when(
        F.col("cve_value").contains('"fixed_version":"') & (F.schema_of_variant(member) == "STRING"),
        F.try_variant_get(member, "$", "string"),
    )
    has_version = F.col("fixed_version") != ""
    return (
        flat.where(F.col("package_is_object") & F.col("cve_key").startswith("CVE-"))
        .withColumn("fixed_version", version)
        .select(
            *[c for c in ("asof_run",) if c in flat.columns],
            short_md5(F.lit(SOURCE_CORPUS), "package", "cve_key").alias("observation_id"),
            F.lit(SOURCE_CORPUS).alias("source_id"),
            F.col("cve_key").alias("cve_id"),
            F.col("package").alias("package_name"),
            F.when(has_version, F.lit("fixed")).alias("status"),
            F.when(has_version, F.lit(True)).alias("fix_available"),
            "fixed_version",
            F.col("fetched_at").alias("observed_at"),
            unmarked("cve_value").alias("raw_payload"),
            "fetch_id",
            "shard_no",
            "pkg_pos",
            "cve_pos",
        )
    )


def bodies_of(corpus_docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The bodies whose ``fetch_id`` is listed; the list is as short as the fetch log, so no body is sent around."""
    return corpus_docs.join(F.broadcast(chosen.select("fetch_id").distinct()), "fetch_id", "left_semi")


def _members_of(corpus_docs: DataFrame, chosen: DataFrame, members: DataFrame | None) -> DataFrame:
    """Flattened rows of the chosen bodies: parsed here, unless ``members`` holds them already."""
    if members is not None:
        return members
    return flatten_bodies(bodies_of(corpus_docs, chosen))


def _observations_by_package(flat: DataFrame, chosen: DataFrame) -> DataFrame:
    """Observations of each run, the rows of one package and run together in one task.

    An observation id is made of a package and a key, so rows that share it are together too.
    Neighbouring rows are of one package, so they are sent in little space while their ids,
    which look random, are worked out afterwards.
    """
    in_runs = flat.join(F.broadcast(chosen.select("asof_run", "fetch_id")), "fetch_id")
    return corpus_observations(in_runs.repartition("asof_run", "package"))


def land_corpus(corpus_docs: DataFrame, chosen: DataFrame, runs: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The corpus raw table of every run in ``runs``, with the fetch each row came from.

    ``chosen`` maps ``(asof_run, fetch_id)`` to the shards in force (last good landing).
    Each chosen body is parsed once, even when several runs use it, and not at all where
    ``members`` (:func:`flatten_bodies`) holds it. A repeated
    ``observation_id`` within a run keeps the lowest shard, then the first position.
    """
    obs = _observations_by_package(_members_of(corpus_docs, chosen, members), chosen)
    first = Window.partitionBy("asof_run", "package_name", "observation_id").orderBy("shard_no", "pkg_pos", "cve_pos")
    return (
        obs.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .join(F.broadcast(runs.select("asof_run", "run_id")), "asof_run")
        .select(
            "asof_run",
            "observation_id",
            "source_id",
            "cve_id",
            "package_name",
            "status",
            "fix_available",
            "fixed_version",
            "observed_at",
            "raw_payload",
            "run_id",
            "fetch_id",
        )
    )


def own_observation_ids(corpus_docs: DataFrame, chosen: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``(asof_run, observation_id)`` of the rows that :func:`land_corpus` gives, without the rest of them."""
    obs = _observations_by_package(_members_of(corpus_docs, chosen, members), chosen)
    return obs.select("asof_run", "package_name", "observation_id").distinct().drop("package_name")


def corpus_rejects(
    corpus_docs: DataFrame,
    own_docs: DataFrame,
    unparseable: DataFrame,
    chosen: DataFrame,
    members: DataFrame | None = None,
) -> DataFrame:
    """Corpus records failing validation: ``(asof_run, source, reason, locator, record)``.

    ``unparseable`` lists ``(asof_run, fetch_id)`` of each run's own successful corpus
    fetches, found among ``own_docs``, whose body does not parse. Within the bodies in
    force (``chosen``), package values that are not objects and CVE keys not starting with
    ``CVE-`` are reported. ``members`` is as in :func:`land_corpus`.
    """
    # The list is as short as the fetch log, and bodies are large, so these are not sent around.
    broken = own_docs.join(F.broadcast(unparseable.select("asof_run", "fetch_id")), "fetch_id").select(
        "asof_run",
        F.lit("unparseable body").alias("reason"),
        F.col("fetch_id").cast("string").alias("locator"),
        F.col("body").alias("record"),
    )
    chosen = chosen.select("asof_run", "fetch_id")
    # One pass finds both kinds, as parsing costs most. A package that is no object has no
    # CVE key, which the locator then leaves out.
    not_object = ~F.col("package_is_object")
    bad_key = F.col("cve_key").isNotNull() & ~F.col("cve_key").startswith("CVE-")
    failing = _members_of(corpus_docs, chosen, members).where(not_object | bad_key).select(
        "fetch_id",
        F.when(not_object, "package value not object").otherwise("cve key not CVE-").alias("reason"),
        F.concat_ws("/", F.col("fetch_id").cast("string"), "package", "cve_key").alias("locator"),
        F.when(not_object, F.to_json(F.struct("package", unmarked("package_value").alias("value"))))
        .otherwise(F.to_json(F.struct("package", "cve_key", unmarked("cve_value").alias("value"))))
        .alias("record"),
    )
    in_force = failing.join(chosen, "fetch_id").drop("fetch_id")
    return broken.unionByName(in_force).withColumn("source", F.lit(SOURCE_CORPUS))
