"""Tests for inference with pretrained models. All sample texts are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.onnx_models import build_bag_of_tokens_model
from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.jobs.networks import embed_ids, score_texts
from threshfold.models.towers import save_tower
from threshfold.operators.subwords import WORD_START, Vocabulary
from threshfold.operators.tokenizers import with_token_inputs

REVIEW_SCHEMA = "review_id long, body string"


def softmax(logits):
    exp_logits = np.exp(logits - np.max(logits, axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@pytest.mark.parametrize(
    "shape", [("rows", "tokens"), (1, 40)], ids=["free shape", "fixed shape"]
)
def test_text_scores_match_direct_computation(spark, random, tmp_path, shape):
    token_logits = random.normal(size=(259, 3)) / 4
    (tmp_path / "model.onnx").write_bytes(
        build_bag_of_tokens_model(token_logits, shape)
    )
    cases = {
        "Good @you #Film http://x.example": "good film",
        None: "",
        "बहुत अच्छा": "बहुत अच्छा",
    }
    cases |= {"xyz"[n % 3] * n: "xyz"[n % 3] * n for n in range(45)}
    texts_df = create_local_df(spark, enumerate(cases), REVIEW_SCHEMA).coalesce(2)
    run = score_texts(
        texts_df,
        str(tmp_path / "model.onnx"),
        str(tmp_path / "output"),
        input_length=40,
    )
    scores = to_sorted_pandas(run.table("scores"), "review_id")
    token_lists = [list(cleaned_text.encode()) for cleaned_text in cases.values()]
    expected = softmax(
        [
            token_logits[[1, *(byte + 3 for byte in tokens[:38]), 2]].sum(axis=0)
            for tokens in token_lists
        ]
    )
    np.testing.assert_allclose(
        scores[["p_negative", "p_neutral", "p_positive"]], expected, atol=1e-5
    )
    assert scores.predicted_label.tolist() == [
        ("negative", "neutral", "positive")[k] for k in expected.argmax(axis=1)
    ]
    assert scores.truncated.tolist() == [len(tokens) > 38 for tokens in token_lists]
    with pytest.raises(FileNotFoundError):
        score_texts(texts_df, str(tmp_path / "absent.onnx"), str(tmp_path / "output"))


def test_token_inputs_support_huggingface_and_native_tokenizer_files(spark, tmp_path):
    hf_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a": 1, "b": 2, "[CLS]": 3, "[PAD]": 4}, "?")
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    hf_tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 3)]
    )
    hf_tokenizer.enable_padding(pad_id=4)
    hf_tokenizer.save(str(tmp_path / "packaged.json"))
    Vocabulary([WORD_START, "a", "b"], [(WORD_START, "a", 9)]).save(
        spark, str(tmp_path / "own.json")
    )
    texts_df = create_local_df(
        spark, enumerate(["a b", "b b b b b", None]), REVIEW_SCHEMA
    )
    expected = {
        "packaged.json": [[3, 1, 2, 4, 4], [3, 2, 2, 2, 2], [3, 4, 4, 4, 4]],
        "own.json": [[1, 6, 3, 5, 2], [1, 3, 5, 3, 2], [1, 2, 0, 0, 0]],
    }
    for filename, ids in expected.items():
        inputs = to_sorted_pandas(
            with_token_inputs(texts_df, "body", str(tmp_path / filename), 5),
            "review_id",
        )
        assert np.stack(
            inputs.input_ids
        ).tolist() == ids and inputs.truncated.tolist() == [False, True, False]
        np.testing.assert_array_equal(
            np.stack(inputs.attention_mask), np.not_equal(ids, ids[-1][-1])
        )


def test_embed_ids_with_saved_encoder(spark, random, tmp_path):
    encoder_dir = str(tmp_path / "encoder")
    output_dir = str(tmp_path / "output")
    embeddings = random.normal(size=(3, 4))
    layers = [
        (random.normal(size=(6, 16)), random.normal(size=16)),
        (random.normal(size=(16, 4)), np.ones(4)),
    ]
    embeddings_df = create_local_df(
        spark, enumerate(embeddings.tolist()), "entity_id int, values array<double>"
    )
    save_tower(encoder_dir, "user", embeddings_df, 4, layers)
    save_tower(encoder_dir, "item", embeddings_df, 4)
    rows = [
        ("item", 2, [5.0]),
        ("user", 0, [1.0, None]),
        ("user", 1, None),
        ("user", 2, [3.0, 4.0]),
        ("user", 9, None),
    ]
    ids_df = create_local_df(
        spark, rows, "entity string, entity_id int, traits array<double>"
    )
    for input_df, traits in (
        (ids_df, [[1, 0], [0, 0], [3, 4]]),
        (ids_df.drop("traits"), np.zeros((3, 2))),
    ):
        run = embed_ids(input_df, encoder_dir, output_dir)
        actual = to_sorted_pandas(run.table("vectors"), "entity", "entity_id")
        hidden = np.maximum(
            np.hstack([embeddings, traits]) @ layers[0][0] + layers[0][1], 0
        )
        encoded = np.vstack([embeddings[2], hidden @ layers[1][0] + 1])
        np.testing.assert_allclose(
            np.stack(actual.unit_vector[:4]),
            encoded / np.linalg.norm(encoded, axis=1)[:, None],
        )
        assert (
            actual.known.tolist() == [True] * 4 + [False]
            and actual.unit_vector[4] is None
        )
    assert run.report()["entities"][1] == {"entity": "user", "n_ids": 4, "n_known": 3}
    with pytest.raises(FileNotFoundError):
        embed_ids(ids_df, str(tmp_path / "absent"), output_dir)
    with pytest.raises(ValueError, match="none for shop"):
        embed_ids(ids_df.replace("item", "shop"), encoder_dir, output_dir)
    save_tower(
        encoder_dir,
        "shop",
        embeddings_df.selectExpr("entity_id", "array(0) AS values"),
        1,
    )
    with pytest.raises(PySparkException, match="unit length"):
        embed_ids(ids_df.replace("item", "shop"), encoder_dir, output_dir)
