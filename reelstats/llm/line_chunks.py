"""Removing passages that repeat across documents, found as content-defined chunks of lines.

A document is cut into lines, and these after sentences and clauses, as a
paragraph is often one long line.  A hash rolls over the lines: at each line
it combines this one and the last of a run about half a passage long.  Where
it is the smallest within a passage's length, a chunk begins.  That depends on the passage alone, so
every run of lines long enough has a chunk at the same place wherever it
stands.  Chunks that occur in several places are compared by SHA-256 with
their first occurrence, and each match is extended line by line in both
directions.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import quoted, without, written

# What ends a line.  The mark stands between lines while a text is cut;
# texts that hold it already are cut by the pattern, which is slower.
MARK = "\x01"
ENDS = (". ", "! ", "? ", ", ", "\n")
LINE = r"[^\n]*?(?:[.!?,] |\n|\z)"
LINES = 0xFFFFF
# Orders all chunks: by the document's key of 44 bits, then by line.
PLACE = f"(shiftleft(doc, 20) | least(start, {LINES}))"
FEWEST_WORDS = 25
WORD = r"[^\\x20\\x09-\\x0D]+"


def lines_of(text: Column) -> Column:
    """The text's lines with their separators; joined they are the text again."""
    marked = text
    for end in ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    return (F.when(F.contains(text, F.lit(MARK)), F.regexp_extract_all(text, F.lit(LINE), F.lit(0)))
            .otherwise(F.split(marked, MARK)))


# Running totals of an array: each pass adds the total that ends where the one so far begins.
TOTALS = """aggregate(sequence(0, length(bin(size({0})))), {0}, (sums, k) -> transform(sums,
    (s, i) -> s + if(i >= shiftleft(1, k), sums[i - shiftleft(1, k)], 0)))"""


def measured(docs: DataFrame, wanted: Column | None = None) -> DataFrame:
    """``docs`` with the ``lines`` of their ``text``, and of these: ``hashes``, ``upto`` (words before each line and in all)
    and ``at`` (the line of each word).

    A line without words counts as one word, and each further space in a row
    as one more.  Rows that aren't ``wanted`` get nulls.
    """
    lines = lines_of(F.col("text"))
    # Counting spaces is much faster than matching words, but texts may hold other white space.
    others = reduce(Column.__or__, (F.contains("text", F.lit(c)) for c in "\t\v\f\r"))
    words = F.when(others, F.expr(f"transform(lines, line -> greatest(regexp_count(line, '{WORD}'), 1))")).otherwise(F.expr(
        "transform(lines, line -> octet_length(line) - octet_length(replace(line, ' ', '')) + if(endswith(line, ' '), 0, 1))"))
    return (docs.withColumn("lines", lines if wanted is None else F.when(wanted, lines))
            .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(F.rtrim(line))))
            .withColumn("sizes", words)
            .withColumn("upto", F.expr(f"concat(array(0), {TOTALS.format('sizes')})"))
            .withColumn("at", F.expr("flatten(transform(sizes, (n, i) -> array_repeat(i, n)))")))


def end_of(start: str, words: int) -> str:
    """Where the shortest run of lines from ``start`` with so many words ends; null if the text ends before."""
    return f"(get(at, get(upto, {start}) + {words - 1}) + 1)"


def chunks_of(docs: DataFrame, fewest_words: int) -> DataFrame:
    """One row for each chunk of the measured ``docs``: ``hash``, ``doc`` and ``start``.

    Every run of lines with ``fewest_words`` words holds a whole chunk that
    the run's own lines determine.
    """
    half = (fewest_words + 1) // 2
    # The low bits of each hash give way to its line, so that the smallest also tells where it is.
    rolling = f"""if(size(at) < {fewest_words}, array(), transform(sequence(0, at[greatest(size(at) - {half}, 0)]),
        i -> ((hashes[i] ^ shiftleft(hashes[{end_of('i', half)} - 1], 1)) & {~LINES}L) | (i & {LINES})))"""
    smallest = f"""if(size(rolling) = 0, array(), transform(sequence(0, at[greatest(size(at) - {fewest_words}, 0)]),
        i -> i + cast((array_min(slice(rolling, i + 1, at[upto[{end_of('i', fewest_words)}] - {half}] - i + 1)) - i) & {LINES} as int)))"""
    chunk = f"named_struct('hash', xxhash64(slice(hashes, i + 1, {end_of('i', half)} - i)), 'start', i)"
    return (docs.withColumn("rolling", F.expr(rolling)).withColumn("starts", F.array_distinct(F.expr(smallest)))
            .select("doc", F.explode(F.expr(f"transform(starts, i -> {chunk})")).alias("c")).select("c.hash", "doc", "c.start"))


# The digest of the lines from one place to another, without the separators at line ends.
DIGEST = "unhex(sha2(array_join(transform(slice(lines, {0} + 1, {1} - {0}), line -> rtrim(line)), '\\n'), 256))"
# How many elements two arrays have in common at their beginnings.
COMMON = "coalesce(nullif(array_position(zip_with({0}, {1}, (x, y) -> x <=> y), false), 0) - 1, size({0}))"
# Overlapping or touching runs of lines as one.
MERGED = """aggregate(array_sort(same), cast(array() as array<struct<start: int, end: int>>),
    (done, c) -> if(size(done) > 0 and done[size(done) - 1].end >= c.start,
        concat(slice(done, 1, size(done) - 1), array(named_struct('start', done[size(done) - 1].start,
            'end', greatest(done[size(done) - 1].end, c.end)))),
        concat(done, array(c))))"""
# The lines before, between and after the runs.
REST = """array_join(flatten(transform(sequence(0, size(runs)), k -> slice(lines, if(k = 0, 0, runs[k - 1].end) + 1,
    if(k = size(runs), size(lines), runs[k].start) - if(k = 0, 0, runs[k - 1].end)))), '')"""


def first_passages(chunks: DataFrame, packed: DataFrame, turn: Column, fewest_words: int) -> DataFrame:
    """Of each repeated chunk: ``hash``, its ``first`` place, and from there its ``digest`` and the hashes of the lines around it.

    ``before`` runs backwards from the chunk and ``onward`` begins with it;
    both reach a passage's length beyond it, where the next chunk takes over.
    """
    half = (fewest_words + 1) // 2
    repeated = (chunks.groupBy("hash").agg(F.min(F.expr(PLACE)).alias("first"), F.max(F.expr(PLACE)).alias("last"))
                .filter("first != last"))
    own = f"""transform(filter(transform(own, c -> named_struct('hash', c.hash, 'first', c.first, 'start', c.start,
            'end', {end_of('c.start', half)})), c -> c.end is not null),
        c -> named_struct('hash', c.hash, 'first', c.first, 'digest', {DIGEST.format('c.start', 'c.end')},
            'before', reverse(slice(hashes, at[greatest(upto[c.start] - {fewest_words}, 0)] + 1,
                c.start - at[greatest(upto[c.start] - {fewest_words}, 0)])),
            'onward', slice(hashes, c.start + 1, at[least(upto[c.end] + {fewest_words}, size(at)) - 1] + 1 - c.start)))"""
    # Of documents that share a key, always the same one gives the passage.
    return (measured(repeated.groupBy(F.shiftright("first", 20).alias("doc"))
                     .agg(F.collect_list(F.expr(f"named_struct('hash', hash, 'first', first, 'start', cast(first & {LINES} as int))"))
                          .alias("own"))
                     .join(packed, "doc").select("own", turn.alias("turn"), "text"))
            .select("turn", F.explode(F.expr(own)).alias("own"))
            .groupBy("own.hash").agg(F.min_by("own", "turn").alias("own"))
            .select("hash", "own.first", "own.digest", "own.before", "own.onward"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and ``removed_lines``, their number of lines.

    One occurrence stays: that in the document whose hash of id and text is
    least, so one document keeps all it shares with later ones.  Runs of
    repeated lines of fewer than ``fewest_words`` words (at least 2) stay too,
    so that short headings and licence lines remain.  Null texts stay null.
    Rows with the same id and text are one document: they lose the same lines.
    A column already called ``removed_lines`` is replaced.
    """
    half = (fewest_words + 1) // 2
    kept = without(docs, ["removed_lines"])
    column = F.col(quoted(text))
    others = {c: f"_{k}" for k, c in enumerate(kept.columns) if c != text}
    packed = kept.select(F.shiftright(F.xxhash64(quoted(doc_id), column), 20).alias("doc"), column.alias("text"),
                         *[F.col(quoted(c)).alias(name) for c, name in others.items()])
    # Stored, as they are read twice: to find what repeats, and where.
    chunks = written(chunks_of(measured(packed.select("doc", "text")), fewest_words))
    # Both joins with the texts need all columns of the documents, so Spark shuffles the texts only once.
    passages = first_passages(chunks, packed, F.xxhash64(*others.values()), fewest_words)
    repeats = (chunks.join(passages, "hash").filter(f"{PLACE} != first")
               .withColumn("within", F.expr(f"if(doc = shiftright(first, 20), cast(first & {LINES} as int), null)"))
               .groupBy("doc").agg(F.collect_list(F.struct("start", "within", "digest", "before", "onward")).alias("repeats")))

    # What repeats its own document begins after a whole passage there, or too little of that would be left.
    ends = f"""filter(transform(repeats, c -> named_struct('c', c, 'end', {end_of('c.start', half)},
        'from', if(c.within is null, 0, {end_of('c.within', fewest_words)}))), r -> r.c.start >= r.from)"""
    same = f"""transform(filter(ends, r -> r.c.digest = {DIGEST.format('r.c.start', 'r.end')}), r -> named_struct(
        'start', greatest(r.from, r.c.start - cast({COMMON.format('r.c.before', '''reverse(slice(hashes,
            greatest(r.c.start - size(r.c.before), 0) + 1, least(r.c.start, size(r.c.before))))''')} as int)),
        'end', r.c.start + cast({COMMON.format('r.c.onward', 'slice(hashes, r.c.start + 1, size(r.c.onward))')} as int)))"""
    words = F.expr(f"""filter({MERGED}, c -> regexp_count(
        array_join(slice(lines, c.start + 1, c.end - c.start), ''), '{WORD}') >= {fewest_words})""")
    cut = (measured(packed.join(repeats, "doc", "left"), F.col("repeats").isNotNull())
           .withColumn("ends", F.expr(ends)).withColumn("same", F.expr(same)).withColumn("runs", words)
           .withColumn("left", F.when(F.size("runs") > 0, F.expr(REST)).otherwise(F.col("text"))))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, c: n + c["end"] - c["start"]), F.lit(0))
    # Exploding one struct keeps later filters on these columns from working the text out again.
    cut = cut.select(*others.values(), F.explode(F.array(F.struct(F.col("left").alias("text"), removed.alias("removed")))).alias("cut"))
    return cut.select(*[F.col("cut.text").alias(c) if c == text else F.col(others[c]).alias(c) for c in kept.columns],
                      F.col("cut.removed").alias("removed_lines"))
