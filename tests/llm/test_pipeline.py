"""The corpus pipeline on made-up documents with missing, empty and repeated ones."""

import corpus_pipeline
from spokeshop.llm.pretokens import read_vocabulary, text_encoding
from spokeshop.llm.tables import DOCUMENT_COLUMNS
from spokeshop.session import run_folder
from spokeshop.sources.tables import write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(k):
    return " ".join(f"w{i * 7919 * (k + 1) % 10007}" for i in range(60))


def rows():
    texts = [(k, sentence(k)) for k in range(12)]
    texts += [(20, sentence(3)), (5, sentence(5)), (21, None), (22, ""), (23, "too short"), (24, sentence(24) + " write to someone@mail.example now")]
    texts += [(None, sentence(30))]
    return [(k, t, None if k == 7 else "en", None if k == 8 else "src_1" if k == 9 else "src1", None if t is None else len(t)) for k, t in texts]


def test_each_stage_takes_effect(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    keys = lambda df: sorted(str(r.doc_id) for r in df.select("doc_id").collect())
    good = corpus_pipeline.keep_good_text(spark, docs, "")
    assert keys(good) == sorted(map(str, [*range(12), 5, 20, 24, None]))
    single = corpus_pipeline.drop_near_copies(spark, good, "")
    assert keys(single) == sorted(map(str, [*range(12), 24, None]))
    masked = corpus_pipeline.mask_personal_data(spark, single, "")
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[24] == sentence(24) + " write to [EMAIL] now" and texts[3] == sentence(3)
    mixed = corpus_pipeline.mix(spark, masked, "")
    assert mixed.columns == list(DOCUMENT_COLUMNS) and set(keys(mixed)) <= set(keys(masked)) and mixed.count()
    encode = text_encoding(read_vocabulary()).encode_ordinary
    assert all(list(r.ids) == encode(texts[r.doc_id]) for r in corpus_pipeline.tokenize(spark, mixed, "").collect())


def test_an_empty_corpus_gives_no_tokens(spark):
    folder = run_folder(spark, "test-pipeline")
    write_table(spark.createDataFrame([], SCHEMA), folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids"] and out.count() == 0
