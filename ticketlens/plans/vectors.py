"""Jobs over word vectors, sentence vectors, clusterings and topic models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel, LocalLDAModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import cluster as K
from ticketlens.operators import embed as EM
from ticketlens.operators import prepare as P
from ticketlens.operators import topics as TP
from ticketlens.operators.similarity import similar_requests as _similar
from ticketlens.plans import tables as TB
from ticketlens.sources.feeds import read_strings
from ticketlens.sources.reports import write_json
from ticketlens.sources.store import materialize, read_stored, stored, write_table
from ticketlens.workspace import build_lock, fresh_dir, path_exists

KS = (5, 10, 15, 20, 25, 30)
SYNONYM_PROBES = ("leak", "rat", "music", "hydrant", "graffiti", "zzzq")


def _dir(spark: SparkSession, source: str, name: str) -> str:
    return f"{TB.derived_dir(spark, source, 'text_vectors')}/{name}"


def _saved(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/metadata/_SUCCESS")


def usable(spark: SparkSession, source: str) -> DataFrame:
    return P.filter_usable(TB.corpus(spark, source), 2).select("unique_key", "label_canonical", "tokens")


# ---------------------------------------------------------------- word vectors


# Tasks that train word vectors side by side, at every size; raise it for larger corpora.
WORD2VEC_PARTITIONS = 4


def word_vector_model(spark: SparkSession, source: str) -> Word2VecModel:
    """The saved word-vector model, trained on the usable rows when missing."""
    path = _dir(spark, source, "models/word2vec")
    with build_lock(path):
        if not _saved(spark, path):
            EM.train_word_vectors(usable(spark, source), num_partitions=WORD2VEC_PARTITIONS).write().overwrite().save(path)
        return Word2VecModel.load(path)


def word_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The stored (word, vector) table of the word-vector model."""
    path = _dir(spark, source, "tables/word_vectors")
    model = word_vector_model(spark, source)
    with build_lock(path):
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table(EM.word_vector_table(model), path)
        return read_stored(spark, path)


def document_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Mean word vector of every usable row."""
    return EM.document_vectors(word_vector_model(spark, source), usable(spark, source))


def synonyms(spark: SparkSession, source: str) -> DataFrame:
    """Five nearest words to each probe word in the word-vector space."""
    return EM.synonyms(word_vectors(spark, source), SYNONYM_PROBES, 5)


def _word_sweep(spark: SparkSession, source: str, metric: str):
    docs = document_vectors(spark, source)
    return K.sweep_k(docs, "vector", KS, sample=200_000, metric=metric)


def word_vector_run(spark: SparkSession, source: str) -> DataFrame:
    """Word vectors, mean vectors per row, k chosen by squared silhouette, k-means on all rows."""
    model = word_vector_model(spark, source)
    # Not kept: a vector takes far more room than the words it comes from, and k-means keeps its own copy.
    docs = EM.document_vectors(model, usable(spark, source), ("unique_key", "label_canonical", "tokens"))
    sweep, models = K.sweep_k(docs, "vector", KS, sample=200_000, metric="squared")
    best_k = sweep.where("is_best").select("k").first()[0]
    rows = K.as_vector(docs, "vector")
    n = docs.count()
    model = models[best_k] if n <= 200_000 else K.fit_kmeans(rows, best_k, max_iter=20, seed=42)
    model.write().overwrite().save(_dir(spark, source, "models/kmeans_words"))
    write_table(sweep, _dir(spark, source, "tables/word_sweep"))
    scored = K.assign_clusters(model, rows)
    write_table(scored.select("unique_key", "cluster", "label_canonical", "tokens"), _dir(spark, source, "tables/word_clusters"))
    write_table(K.silhouette_table(spark, best_k, K.silhouette_squared(scored)), _dir(spark, source, "tables/word_silhouette"))
    assigned = read_stored(spark, _dir(spark, source, "tables/word_clusters"))
    reports = _dir(spark, source, "reports")
    write_json(K.cluster_top_terms(assigned), f"{reports}/word_cluster_terms")
    write_json(K.cluster_top_labels(assigned), f"{reports}/word_cluster_labels")
    return assigned.select("unique_key", "cluster")


# ---------------------------------------------------------------- sentence vectors


def text_encoder(spark: SparkSession, source: str) -> EM.Encoder:
    """The pretrained encoder stored as a table of word pieces."""
    return EM.piece_encoder(TB.read_table(spark, source, "encoder_pieces"))


def embed_texts(spark: SparkSession, source: str) -> DataFrame:
    """Unit-length 384-d vectors of every request text that is not blank; null for texts without letters."""
    rows = P.filter_text_length(TB.corpus(spark, source), 1)
    return EM.embed_text(rows, text_encoder(spark, source)).select("unique_key", "label_canonical", "problem_detail", "embedding")


def text_index(spark: SparkSession, source: str) -> DataFrame:
    """The stored vector, number of requests and most frequent category of each request text.

    Texts count as one when their words (runs of a-z) are the same.
    """

    def build() -> DataFrame:
        text = F.array_join(F.regexp_extract_all(F.lower("problem_detail"), F.lit("([a-z]+)")), " ")
        counts = TB.corpus(spark, source).groupBy(text.alias("text"), "label_canonical").agg(F.count("*").alias("n"))
        label = F.when(F.col("label_canonical").isNotNull(), F.struct(-F.col("n"), "label_canonical"))
        texts = counts.where("text <> ''").groupBy("text").agg(
            F.sum("n").alias("requests"), F.min(label)["label_canonical"].alias("label_canonical")
        )
        return EM.embed_text(texts, text_encoder(spark, source), "text", element="double").where("embedding is not null")

    path = f"{TB.derived_dir(spark, source, 'encoder_pieces')}/tables/text_index"
    return materialize(spark, build, path, 0, ["text", "requests", "label_canonical", "embedding"])


def search_requests(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """The k request texts nearest in meaning to each phrase of ``probe_vectors``."""
    phrases = TB.read_table(spark, source, "probe_vectors").select("probe_id", "phrase")
    asked = EM.embed_text(phrases, text_encoder(spark, source), "phrase", element="double")
    index = text_index(spark, source)
    return _similar(index, asked, k, keep_cols=("text", "requests", "label_canonical"), decimals=6)


def text_vectors(spark: SparkSession, source: str) -> DataFrame:
    return TB.read_table(spark, source, "text_vectors")


def sweep_k(spark: SparkSession, source: str) -> DataFrame:
    """k sweep over sentence vectors, scored by plain Euclidean silhouette."""
    table, _ = K.sweep_k(text_vectors(spark, source), "embedding", KS, sample=200_000, metric="euclidean")
    return table


def _label_per_text(spark: SparkSession, source: str) -> DataFrame:
    """One canonical label per key and text of the current feed (the smallest of several)."""
    rows = P.normalize_columns(read_strings(spark, TB.table_path(source, "requests_current")))
    labelled = P.canonical_label(rows, TB.lookups(spark, source)[0])
    return labelled.groupBy("unique_key", "problem_detail").agg(F.min("label_canonical").alias("label_canonical"))


def sentence_cluster_run(spark: SparkSession, source: str) -> DataFrame:
    """Sentence vectors clustered with k chosen by silhouette (best of 10 starts per k, all rows)."""
    vecs = text_vectors(spark, source)
    sweep, models = K.sweep_k(vecs, "embedding", KS, sample=None, metric="euclidean", n_init=10)
    best = sweep.where("is_best").select("k").first()[0]
    model = models[best]
    model.write().overwrite().save(_dir(spark, source, "models/kmeans_sentences"))
    write_table(sweep, _dir(spark, source, "tables/sentence_sweep"))
    assigned = K.assign_clusters(model, K.as_vector(vecs, "embedding")).select(
        "unique_key", "problem_detail", "embedding", "cluster"
    )
    stored = assigned.join(_label_per_text(spark, source), ["unique_key", "problem_detail"], "left")
    write_table(stored, _dir(spark, source, "tables/sentence_vectors"))
    saved = read_stored(spark, _dir(spark, source, "tables/sentence_vectors"))
    write_json(K.cluster_top_labels(saved), _dir(spark, source, "reports/sentence_cluster_labels"))
    return saved.select("unique_key", "cluster")


def compare_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Word-vector against sentence-vector clustering on the plain silhouette at the best k."""
    sweep_a, _ = _word_sweep(spark, source, "euclidean")
    return K.compare_embeddings(sweep_a, sweep_k(spark, source))


def similar_requests(spark: SparkSession, source: str) -> DataFrame:
    """The three stored texts most similar to each probe vector."""
    return _similar(text_vectors(spark, source), TB.read_table(spark, source, "probe_vectors"), 3)


# ---------------------------------------------------------------- topics


def topic_model(spark: SparkSession, source: str):
    """The saved topic model and its vocabulary, fitted when missing."""
    path = _dir(spark, source, "models/lda")
    vocab_path = _dir(spark, source, "tables/lda_vocabulary")
    with build_lock(path):
        if not (_saved(spark, path) and path_exists(spark, f"{vocab_path}/_SUCCESS")):
            model, terms = TP.fit_topics(usable(spark, source), k=25, max_iter=20, seed=42)
            model.write().overwrite().save(path)
            write_table(spark.createDataFrame(list(enumerate(terms)), "term_index int, term string"), vocab_path)
        terms = [r["term"] for r in read_stored(spark, vocab_path).orderBy("term_index").collect()]
        return LocalLDAModel.load(path), terms


def bag_of_words(spark: SparkSession, source: str) -> DataFrame:
    """Vocabulary term counts of every usable row."""
    from ticketlens.operators.features import bag_of_words as _bow, vocabulary

    rows = usable(spark, source)
    return _bow(rows, vocabulary(rows, 10000, 10))


def topic_model_run(spark: SparkSession, source: str) -> DataFrame:
    """LDA with 25 topics over the usable rows; each row's topic mixture."""
    model, terms = topic_model(spark, source)
    mixtures = stored(spark, TP.topic_mixtures(model, usable(spark, source), terms), fresh_dir(spark, "topic-mixtures"))
    reports = _dir(spark, source, "reports")
    write_json(TP.topic_terms(model, terms, 10), f"{reports}/topic_terms")
    write_json(TP.topic_share(mixtures), f"{reports}/topic_share")
    return mixtures


def topic_terms(spark: SparkSession, source: str) -> DataFrame:
    model, terms = topic_model(spark, source)
    return TP.topic_terms(model, terms, 10)


def topic_share(spark: SparkSession, source: str) -> DataFrame:
    model, terms = topic_model(spark, source)
    return TP.topic_share(TP.topic_mixtures(model, usable(spark, source), terms))


# ---------------------------------------------------------------- round trips


def _clustering(spark: SparkSession, source: str, name: str, run) -> KMeansModel:
    """The saved clustering ``name``; ``run`` makes it when missing."""
    path = _dir(spark, source, f"models/{name}")
    with build_lock(path):
        if not _saved(spark, path):
            run(spark, source)
        return KMeansModel.load(path)


def word_clustering(spark: SparkSession, source: str) -> KMeansModel:
    return _clustering(spark, source, "kmeans_words", word_vector_run)


def sentence_clustering(spark: SparkSession, source: str) -> KMeansModel:
    return _clustering(spark, source, "kmeans_sentences", sentence_cluster_run)


def roundtrip_checks(spark: SparkSession, source: str) -> list:
    """(name, model, rows) for the vector models."""
    docs = K.as_vector(document_vectors(spark, source), "vector")
    sent = K.as_vector(text_vectors(spark, source), "embedding")
    return [
        ("word2vec", word_vector_model(spark, source), usable(spark, source)),
        ("kmeans_words", word_clustering(spark, source), docs),
        ("kmeans_sentences", sentence_clustering(spark, source), sent),
    ]
