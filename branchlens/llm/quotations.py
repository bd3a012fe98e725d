"""Conversations from messages that quote each other.

Replies repeat earlier text behind ``>`` signs, one more for each time it was
quoted. Every line is stripped of its signs and hashed in a normal form, and so are
whole passages, alone and with the passage before them. These are looked up among
what earlier messages of the same thread wrote themselves, and the message that
wrote most of the least quoted text is the one replied to. Following these links
gives each message its place in a conversation, and its text without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

QUOTE = r"^(?:[ \t]*>)+[ \t]?"
BLOCK_BITS = 12  # ids are searched in blocks of 2**12, so that common lines are spread over tasks


def quote_level(line: Column) -> Column:
    """Number of quote signs before a line's text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def passage_key(line: Column) -> Column:
    """Hash of a line without quote signs, case and repeated white space."""
    plain = F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " ")
    return F.xxhash64(F.lower(F.trim(plain)))


def without_quotes(text: Column) -> Column:
    """The lines of a text that aren't quoted, without empty lines at the ends; null for null."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def _passages(lines: DataFrame) -> DataFrame:
    """Hashes of runs of lines at one level, alone and together with the run before."""
    in_order = Window.partitionBy("id").orderBy("at")
    new = F.coalesce((F.col("level") != F.lag("level").over(in_order)).cast("int"), F.lit(1))
    runs = lines.withColumn("new", new).withColumn("run", F.sum("new").over(in_order))
    keys = F.transform(F.array_sort(F.collect_list(F.struct("at", "key"))), lambda x: x["key"])
    runs = runs.groupBy("id", "thread", "run", "level").agg(F.xxhash64(keys).alias("key"))
    by_run = Window.partitionBy("id").orderBy("run")
    before = F.struct(F.lag("key").over(by_run).alias("key"), (F.lag("level").over(by_run) - F.col("level")).alias("deeper"))
    runs = runs.withColumn("before", before)
    with_before = runs.where("before.key is not null").select(
        "id", "thread", "level", F.xxhash64("before.key", "before.deeper", "key").alias("key"), F.lit(True).alias("in_context")
    )
    return runs.select("id", "thread", "level", "key", F.lit(False).alias("in_context")).unionByName(with_before)


def _best_before(marks: DataFrame, place: list[str]) -> DataFrame:
    """For rows without a ``value``, the largest one among rows of the same place with smaller ids, as ``best``.

    ``place`` holds columns without nulls. Places of any size are spread over tasks by blocks of ids.
    """
    marks = marks.withColumn("block", F.shiftright("id", BLOCK_BITS))
    near = Window.partitionBy(*place, "block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy(*place).orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    blocks = marks.groupBy(*place, "block").agg(F.max("value").alias("last")).withColumn("earlier", F.max("last").over(far))
    blocks = blocks.where("earlier is not null").select(*place, "block", "earlier")
    found = marks.withColumn("near", F.max("value").over(near)).where("value is null").join(blocks, [*place, "block"], "left")
    best = F.greatest("near", "earlier")
    return found.withColumn("best", best).where("best is not null").drop("near", "earlier", "block", "value")


def _latest_authors(marks: DataFrame) -> DataFrame:
    """For everything quoted, the latest earlier message of the thread that wrote it."""
    found = _best_before(marks.withColumn("value", F.when(F.col("level") == 0, F.col("id"))), ["place"])
    return found.select("id", "level", F.col("best").alias("parent"), "in_context")


def _authors_of_rarest_line(lines: DataFrame) -> DataFrame:
    """Of all earlier messages that wrote a quote's rarest known line, the one that wrote most of the quote, or the latest of them.

    Quotes of the same lines are looked up once, so that a text which everyone writes
    and quotes costs as many steps as it has authors, not authors times quotes.
    """
    written = lines.where("level = 0").select("place", "id").distinct()
    known = written.groupBy("place").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    quoted = lines.where("level > 0").join(known, "place").where("first < id")
    parts = F.array_sort(F.collect_list(F.struct("n", "place", "size")))
    quotes = quoted.groupBy("id", "level").agg(parts.alias("parts")).withColumn("quote", F.xxhash64("parts"))
    quotes = stored(quotes, "known-quotes")
    kinds = quotes.groupBy("quote").agg(F.any_value("parts").alias("parts"))
    authors = kinds.select("quote", F.col("parts")[0]["place"].alias("place")).join(written, "place").select("quote", "id")
    wanted = kinds.select("quote", F.explode("parts").alias("part")).select("quote", "part.place", "part.size")
    scores = authors.join(wanted, "quote").join(written, ["place", "id"]).groupBy("quote", "id").agg(F.sum("size").alias("size"))
    scores = scores.select("quote", "id", F.lit(0).alias("level"), F.struct("size", "id").alias("value"))
    asked = quotes.select("quote", "id", "level", F.lit(None).cast(scores.schema["value"].dataType).alias("value"))
    found = _best_before(scores.unionByName(asked), ["quote"])
    return found.select("id", "level", F.col("best.id").alias("parent"), F.lit(False).alias("in_context"))


def link_replies(messages: DataFrame) -> DataFrame:
    """The message each message replies to: ``id``, ``parent``.

    ``messages`` has ``id`` (unique, later ones larger), ``thread`` and ``text``.
    Only messages with a quoted line that an earlier one of the thread wrote appear.
    Of several authors the one that wrote most of the quote counts, then one whose own
    quotes stand before it, then the latest. Considered are all messages that wrote the
    quote's rarest known line, and the latest that wrote any other line or passage of it.
    """
    lines = messages.select("id", "thread", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("id", "thread", "at", quote_level(F.col("line")).alias("level"), passage_key(F.col("line")).alias("key"), F.length("line").alias("size"))
    lines = stored(lines.where(F.col("key") != passage_key(F.lit(""))).distinct(), "message-lines")
    place = F.xxhash64(F.col("thread").isNull(), "thread", "key")  # what was written, and in which thread
    marks = lines.select("id", "thread", "level", "key", F.lit(False).alias("in_context")).unionByName(_passages(lines))
    found = _latest_authors(marks.withColumn("place", place)).unionByName(_authors_of_rarest_line(lines.withColumn("place", place)))
    pairs = stored(found.groupBy("id", "level", "parent").agg(F.max("in_context").alias("in_context")), "reply-candidates")
    written = lines.where("level = 0").select(F.col("id").alias("parent"), "key").distinct()
    votes = lines.select("id", "level", "key", "size").join(pairs, ["id", "level"]).join(written, ["parent", "key"])
    votes = votes.groupBy("id", "level", "parent").agg(F.sum("size").alias("size"), F.max("in_context").alias("in_context"))
    best = F.max_by("parent", F.struct(-F.col("level"), "size", "in_context", "parent"))
    return votes.groupBy("id").agg(best.alias("parent"))


def place_in_conversation(links: DataFrame) -> DataFrame:
    """First message and distance from it for all linked messages: ``id``, ``root``, ``depth``.

    Each round doubles the distance looked back, so long conversations take few.
    """
    far = links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"))
    far = stored(far, "reply-links")
    before, total = -1, far.agg(F.sum("depth")).first()[0] or 0
    while total != before:
        next_ = far.select(F.col("id").alias("root"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        far = far.join(next_, "root", "left").select(
            "id", F.coalesce("next_root", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
        far = stored(far, "reply-links")
        before, total = total, far.agg(F.sum("depth")).first()[0] or 0
    return far


def build_conversations(messages: DataFrame, id: str = "id", thread: str = "thread", text: str = "text") -> DataFrame:
    """Every message with its conversation, its place in it and its own text.

    Returns ``id``, ``thread``, ``parent`` (null where nothing known is quoted),
    ``root``, ``depth`` and ``text`` without quotes; order by ``root``, ``depth``,
    ``id`` to read them. Repeated rows stay and are placed alike. Null texts quote
    nothing. Rows with a null id are conversations of their own.
    """
    plain = messages.select(F.col(id).alias("id"), F.col(thread).alias("thread"), F.col(text).alias("text"))
    links = stored(link_replies(plain.where("id is not null")), "reply-parents")
    placed = links.join(place_in_conversation(links), "id")
    return plain.join(placed, "id", "left").select(
        "id", "thread", "parent", F.coalesce("root", "id").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
        without_quotes(F.col("text")).alias("text"),
    )
