"""Stages of the corpus pipeline over small made-up documents."""

import collections
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from citypulse.llm.encodings import vocabulary_path


def test_packed_sequences_hold_every_document(spark):
    texts = {1: "One short text.", 2: "\n".join(f"line {i} of a long text" for i in range(900)), 3: None, 4: "Ünder the bridge"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = collections.defaultdict(dict)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length <= 1024
        for p in r.pieces:
            found[p.doc_id][p.start] = ids[p.offset:p.offset + p.length]
    encoding = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = [i for _, part in sorted(found[doc_id].items()) for i in part]
        assert ids == [*encoding.encode(text or "", add_special_tokens=False).ids, 2]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(None, one), (None, one), (7, two), (7, two), (9, three), (None, three), (8, three + " more"), (None, None), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert collections.Counter(map(tuple, left)) == collections.Counter([(None, one), (7, two), (8, three + " more"), (None, None), (None, "alone")])


def test_whole_pipeline(spark, scratch):
    """Each stage's decision shows in the packed sequences; columns named like those of the stages do no harm."""
    random.seed(4)
    def text(n):
        return " ".join(random.choice("abcdefghij") * 2 + str(random.randint(0, 9999)) for _ in range(n))
    insults = ["you idiots are worthless trash", "shut up you worthless idiots", "worthless idiots like you are trash"]  # made up for the test
    clean, passage = [text(60) for _ in range(60)], text(50)
    toxic = [f"{text(20)} {random.choice(insults)} {text(20)} {random.choice(insults)}" for _ in range(40)]
    near = clean[0].rsplit(" ", 1)[0] + " end"
    texts = [*clean, *toxic, near, clean[1], f"{text(40)}\n{passage} {text(5)}", f"{passage}\n\n{text(45)}", None, ""]
    rows = [(i, t, "en", 5, 0.9, b"x", 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, _toxicity double, _text_key binary, row_number int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = collections.defaultdict(dict)
    for r in corpus_pipeline.run(spark, scratch).collect():
        for p in r.pieces:
            found[p.doc_id][p.start] = np.frombuffer(bytes(r.ids), "<u4")[p.offset:p.offset + p.length]
    encoding = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    left = {i: encoding.decode([n for _, part in sorted(parts.items()) for n in part.tolist()][:-1]) for i, parts in found.items()}
    gone = {*range(60, 100), 100, 101}  # toxic, a near copy and a copy
    assert left.keys() == set(range(len(texts))) - gone
    for i in left.keys() - {102, 103}:
        assert left[i] == (texts[i] or "")
    assert passage.split()[20] not in left[102] + left[103] and left[102].startswith(texts[102][:100]) and left[103].endswith(texts[103][-100:])
