"""Finding benchmark passages in documents by winnowed fingerprints.

In every window of ``WINDOW`` words the smallest hash of its ``GRAM``-word grams
is the window's fingerprint.  Equal windows have equal fingerprints, and
neighbouring windows mostly share theirs, so a document has far fewer distinct
fingerprints than words, and still every shared window is found.  Documents meet
the benchmark on fingerprints; each hit is extended to the windows it stands
for, whose words decide.

The benchmark's fingerprints are broadcast in blocks of a fixed number of rows;
documents are read once for each block, which is once for any usual benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.session import checkpoint_root

#: Consecutive words that count as a leaked passage.
WINDOW = 10
#: Words of the grams whose hashes are compared.
GRAM = 5
#: Fingerprints, of 8 bytes each, that are broadcast at once.
BLOCK_ROWS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every ASCII character but digits and lower-case letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: A-Z lower-cased, runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER),
                                  _BETWEEN_WORDS), "")


def with_fingerprints(df: DataFrame, window: int) -> DataFrame:
    """Add ``prints``: the fingerprint of the window at each position of ``words``.

    Take it apart with the outer forms of explode: for the others, Spark infers a
    filter on the array's size and computes the whole chain again for each element.
    """
    gram = min(GRAM, window)
    grams = (df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
             .withColumn("grams", F.transform("hashes", lambda first, i: F.xxhash64(
                 first, *(F.get("hashes", i + k) for k in range(1, gram))))))
    least = grams
    if window > gram:
        least = grams.withColumn("grams", F.transform("grams", lambda first, i: F.least(
            first, *(F.get("grams", i + k) for k in range(1, window - gram + 1)))))
    return (least.withColumn("prints", F.slice("grams", 1, F.greatest(F.size("words") - window + 1, F.lit(0))))
            .drop("hashes", "grams"))


def window_text(at: Column, window: int) -> Column:
    """The words of the window at position ``at``, joined by spaces."""
    return F.array_join(F.slice("words", at + 1, window), " ")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """``id_col, n_words, n_hit, items`` of every document.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive
    words of an item, or of a whole item that is shorter; ``items`` lists the
    items found, as sorted strings.  Rows that share an id count as copies of
    one document, and a null text has no words.  Items without words are never
    found; the words of items without an id count, but ``items`` leaves them out.
    """
    checkpoint_root(docs.sparkSession)
    items = (benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"),
                              words_of(F.col(f"`{item_text_col}`")).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("window", F.least(F.size("words"), F.lit(window))).checkpoint())
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), words_of(F.col(f"`{text_col}`")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words").cast("long"))

    # At most one length for each number of words below the window, and the window itself.
    lengths = sorted(row.window for row in items.select("window").distinct().collect())
    found = []
    for length in lengths or [window]:
        passages = with_fingerprints(items.where(F.col("window") == length), length)
        prints = (passages.select(F.explode_outer("prints").alias("print"))
                  .where(F.col("print").isNotNull()).distinct().checkpoint())
        blocks = -(-prints.count() // BLOCK_ROWS) or 1
        for block in range(blocks):
            own = prints.where(F.pmod(F.xxhash64("print"), F.lit(blocks)) == block)
            found.append(_candidates(texts, own, length))
    texts_of_items = reduce(DataFrame.unionByName, [
        with_fingerprints(items.where(F.col("window") == length), length)
        .select("item", "words", F.posexplode_outer("prints").alias("at", "print"))
        .where(F.col("at").isNotNull())
        .select("item", window_text(F.col("at"), length).alias("passage"))
        for length in lengths or [window]])
    holders = texts_of_items.groupBy("passage").agg(F.collect_set("item").alias("holders"))

    candidates = reduce(DataFrame.unionByName, found).checkpoint()
    hits = (candidates.where(F.col("passage").isNotNull()).join(holders, "passage")
            .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("holders")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["at"] + span["length"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), span["at"] + span["length"]
                                        - F.greatest(done["end"], span["at"]))).alias("words")),
        lambda done: done["words"])
    hits = hits.select(F.col("id").alias("hit_id"), covered.alias("n_hit"), "items")
    return (candidates.groupBy("id").agg(F.max("n_words").alias("n_words"))
            .join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _candidates(texts: DataFrame, prints: DataFrame, length: int) -> DataFrame:
    """``id, n_words, at, length, passage``: windows with one of the fingerprints.

    Every document also has one row without a passage, which carries its number
    of words, so that texts are split into words only once.
    """
    every = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("prints"))
    met = (with_fingerprints(texts, length).withColumn("print", F.explode(every))
           .join(F.broadcast(prints.select(F.col("print").alias("known"))),
                 F.col("print") == F.col("known"), "left")
           .where(F.col("print").isNull() | F.col("known").isNotNull()))
    positions = F.filter(F.sequence(F.lit(0), F.size("prints") - 1),
                         lambda at: F.get("prints", at) == F.col("print"))
    return (met.select("id", "n_words", "words",
                       F.explode_outer(F.when(F.col("print").isNotNull(), positions)).alias("at"))
            .select("id", "n_words", "at", F.lit(length).alias("length"),
                    F.when(F.col("at").isNotNull(), window_text(F.col("at"), length)).alias("passage")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs, whatever their ids.

    Each row is judged by its own text, also if it has no id or shares one.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    own_id, text = F.col("doc")[id_col], F.col("doc")[text_col]
    keyed = rows.select(F.struct(own_id.alias("id"), F.xxhash64(text).alias("text")).alias("key"), text.alias("text"))
    found = find_passages(keyed, benchmark, "key", "text").where("n_hit > 0").select("key.*").toDF("leaked", "digest")
    same = own_id.eqNullSafe(F.col("leaked")) & (F.xxhash64(text) == F.col("digest"))
    return rows.join(found, same, "left_anti").select("doc.*")
