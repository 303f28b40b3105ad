import os

from tokenizers import Tokenizer, models, pre_tokenizers

from topiclens.llm import tokens
from tests.llm.samples import documents, texts


def reference(vocabulary):
    names = {piece for piece, _ in vocabulary}
    model = Tokenizer(models.Unigram(vocabulary, 0, all(f"<0x{b:02X}>" in names for b in range(256))))
    model.pre_tokenizer = pre_tokenizers.Metaspace(tokens.SPACE, "always", True)
    return lambda text: len(model.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    count = reference(tokens.read_vocabulary(path))
    found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(documents(spark), path).collect()}
    assert found == {doc: count(text or "") for doc, text in texts().items()}
    assert tokens.count_tokens(documents(spark).limit(0), path).count() == 0


def test_ties_spaces_and_unknown_characters():
    vocabulary = [("<unk>", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁", -1.0),
                  ("▁a", -2.0), ("bb", -1.5)]
    count, counter = reference(vocabulary), tokens.TokenCounter(vocabulary)
    for text in ["aba", "abab ba", " a", "  a", "a ", "a  b", "zz", "azzb zé", "bbb", "", " ", "\n", "a\nb", "baab abba",
                 "▁a", "a ▁ b", "▁", "a▁▁b▁"]:
        assert counter.count_text(text) == count(text), text
