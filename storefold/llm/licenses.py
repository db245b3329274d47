"""Find licence statements in documents and name their family.

A logistic regression over words and word pairs is trained on the wording of licences,
whole and in parts, against all ordinary lines of the collection. It judges every line.
A line is a licence statement if the model is surer of that than on nearly all ordinary
lines. Its family is the most likely one, provided that the line
shares enough word pairs with a text of that family; otherwise the family is unknown.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import saved, table
from storefold.llm.license_texts import NAMES, NOTICES, ORDINARY, STATEMENTS

# Runs of letters, copyright signs, and (c) before a year. Version numbers do not count.
TOKEN = r"\p{L}++|©|\(c\)(?=\s*(?:19|20)\d\d)"
# The ordinary lines of a large collection count as much as this many, all together.
ORDINARY_WEIGHT = 10_000
# Known wordings are few; each counts as much as this many ordinary lines.
WORDING_WEIGHT = 10.0
# Share of ordinary lines that may pass for a licence statement.
MISTAKEN = 0.002
# Ordinary lines may include a statement in unknown words; it must not silence all others.
HIGHEST_LIMIT = 0.9
# Word pairs of the shorter text that the other one must share.
MIN_OVERLAP = 0.5
# Parts of long texts, as they stand on the lines of a wrapped paragraph.
PART_WORDS = 12


def _with_words(lines: DataFrame) -> DataFrame:
    """Add ``words``, ``pairs`` and both together as ``terms`` of ``paragraph``."""
    words = RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=TOKEN, gaps=False)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    lines = lines.withColumn("paragraph", F.coalesce("paragraph", F.lit("")))
    return pairs.transform(words.transform(lines)).withColumn("terms", F.concat("words", "pairs"))


def notice_table(spark: SparkSession) -> DataFrame:
    """(family, paragraph) with one row per known wording."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    rows += [(family, text.format(name)) for family, names in NAMES.items()
             for name in names for text in STATEMENTS]
    return spark.createDataFrame(rows, "family string, paragraph string")


def _examples(notices: DataFrame) -> DataFrame:
    """(label, paragraph): every wording whole, and long ones also in overlapping parts."""
    words = F.split("paragraph", " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - PART_WORDS + 1, F.lit(1)), F.lit(PART_WORDS // 4))
    parts = F.transform(starts, lambda i: F.array_join(F.slice(words, i, PART_WORDS), " "))
    label = F.array_position(F.array(*map(F.lit, NOTICES)), F.col("family")).cast("double")
    return notices.select(label.alias("label"), F.explode(
        F.array_distinct(F.concat(F.array("paragraph"), parts))).alias("paragraph"))


def _overlap(notices: Column, pairs: Column) -> Column:
    """Largest share of word pairs that a line has in common with one of the notices."""
    return F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(n, pairs))
                                   / F.greatest(F.least(F.size(n), F.size(F.array_distinct(pairs))), F.lit(1))))


def train(spark: SparkSession, ordinary: DataFrame) -> tuple[PipelineModel, float]:
    """A fitted model and the probability from which a line counts as a licence statement.

    Lines of ``ordinary`` with a copyright sign, or made up of word pairs of the known
    wordings, are left out; all others train the model and set the limit.
    """
    notices = notice_table(spark)
    # The pairs of a few dozen texts.
    known = _with_words(notices).agg(F.array_distinct(F.flatten(F.collect_list("pairs")))).first()[0]
    repeated = F.size(F.filter("pairs", lambda p: p.isin(known))) >= MIN_OVERLAP * F.size("pairs")
    signed = F.arrays_overlap("words", F.array(F.lit("©"), F.lit("(c)")))
    plain = ((F.size("pairs") == 0) | ~repeated) & ~signed
    wordings = _with_words(_examples(notices))
    # Only terms of the known wordings carry weight, so many lines are the same to the model.
    terms = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(wordings)
    # Left out after the count: a filter before it would cut every line into words several times.
    lines = saved(terms.transform(_with_words(ordinary).withColumn("plain", plain))
                  .groupBy("features", "plain").agg(F.count("*").alias("n")), "ordinary-lines").where("plain")
    total = lines.agg(F.sum("n")).first()[0] or 0
    own = _with_words(spark.createDataFrame([(t,) for t in ORDINARY], "paragraph string"))
    rows = (terms.transform(wordings).select("label", "features", F.lit(WORDING_WEIGHT).alias("weight"))
            .union(terms.transform(own).select(F.lit(0.0), "features", F.lit(1.0)))
            # The few rows above need no tasks of their own in each round of training.
            .coalesce(1)
            .union(lines.select(F.lit(0.0), "features", F.col("n") * min(1.0, ORDINARY_WEIGHT / max(1, total)))))
    weights = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial", weightCol="weight").fit(rows)
    # Rounded, so that there are few values to put in order, however many lines there are.
    limit = (weights.transform(lines)
             .agg(F.percentile(F.round(1 - vector_to_array("probability")[0], 4), F.lit(1 - MISTAKEN), F.col("n")))
             .first()[0])
    return PipelineModel([terms, weights]), min(max(0.5, limit or 0.0), HIGHEST_LIMIT)


def paragraphs_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, paragraph) for every line with a word, lines counted from 0."""
    return (docs.select(id_col, F.posexplode(F.split(text_col, "\n")).alias("line", "paragraph"))
            .where(F.col("paragraph").rlike(r"[^\x20\x09-\x0D]")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, family, probability, overlap, paragraph) for lines that state a licence.

    ``probability`` is that of being a licence statement at all. ``family`` is ``unknown``
    where no family is more likely than all others together, or no text of it is close.
    Null and blank texts have no lines; repeated rows are each reported.
    """
    spark = docs.sparkSession
    model, limit = train(spark, paragraphs_of(docs, id_col, text_col).select("paragraph"))
    scores = vector_to_array("probability")
    families = F.array(*[F.lit(f) for f in NOTICES])
    best = F.array_max(F.slice("scores", 2, len(NOTICES)))
    stated = (model.transform(_with_words(paragraphs_of(docs, id_col, text_col)))
              .select(id_col, "line", "paragraph", "pairs", scores.alias("scores"))
              .withColumn("probability", 1 - F.col("scores")[0]).where(F.col("probability") >= limit)
              .withColumn("guess", F.element_at(families, F.array_position(
                  F.slice("scores", 2, len(NOTICES)), best).cast("int"))))
    # The notices fit in one array per family, whatever the number of documents.
    notices = (_with_words(notice_table(spark)).groupBy(F.col("family").alias("guess"))
               .agg(F.collect_list(F.array_distinct("pairs")).alias("notices")))
    known = (2 * best >= F.col("probability")) & (F.col("overlap") >= MIN_OVERLAP)
    return (stated.join(F.broadcast(notices), "guess")
            .withColumn("overlap", _overlap(F.col("notices"), F.col("pairs")))
            .select(id_col, "line", F.when(known, F.col("guess")).otherwise("unknown").alias("family"),
                    "probability", "overlap", "paragraph"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licenses(table(spark, folder, "documents"))
