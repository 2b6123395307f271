"""Minimal ONNX test models, encoded directly as protobuf using the field numbers from the ONNX specification."""

import numpy as np

ELEMENT_TYPES = {"float32": 1, "int64": 7}


def build_onnx_model(inputs: dict, nodes: str, initializers: dict) -> bytes:
    """Return a serialized ONNX model.

    ``inputs`` maps each input name to its element type and shape. ``nodes`` has one "name = OpType operands" line
    per graph node, ending with the ``logits`` output.
    """
    graph = [
        (2, "test"),
        (12, _encode_value_info("logits", "float32", ["rows", "classes"])),
    ]
    graph += [
        (11, _encode_value_info(name, *tensor_spec))
        for name, tensor_spec in inputs.items()
    ]
    for name, _, op_type, *operands in map(str.split, nodes.strip().splitlines()):
        graph.append(
            (
                1,
                _encode_message(
                    *[(1, operand) for operand in operands], (2, name), (4, op_type)
                ),
            )
        )
    for name, array in initializers.items():
        dims = [(1, size) for size in array.shape]
        graph.append(
            (
                5,
                _encode_message(
                    *dims,
                    (2, ELEMENT_TYPES[array.dtype.name]),
                    (8, name),
                    (9, array.tobytes())
                ),
            )
        )
    return _encode_message(
        (1, 8), (7, _encode_message(*graph)), (8, _encode_message((2, 17)))
    )


def build_linear_model(weights: np.ndarray) -> bytes:
    """Build a model that computes logits by multiplying each feature vector by ``weights``."""
    inputs = {"x": ("float32", ["rows", len(weights)])}
    return build_onnx_model(
        inputs, "logits = MatMul x weights", {"weights": weights.astype(np.float32)}
    )


def build_bag_of_tokens_model(
    embeddings: np.ndarray, shape=("rows", "tokens")
) -> bytes:
    """Build a model whose logits are the sum of the ``embeddings`` rows of all unmasked tokens.

    The attention mask is deliberately declared as the first input.
    """
    nodes = """vectors = Gather table input_ids
               switches = Gather off_on attention_mask
               kept = Mul vectors switches
               sums = ReduceSum kept axis
               logits = Squeeze sums axis"""
    initializers = {
        "table": embeddings.astype(np.float32),
        "off_on": np.float32([[0], [1]]),
        "axis": np.array([1]),
    }
    return build_onnx_model(
        dict.fromkeys(["attention_mask", "input_ids"], ("int64", shape)),
        nodes,
        initializers,
    )


def _encode_value_info(name: str, element_type: str, shape: list) -> bytes:
    shape_proto = _encode_message(
        *[
            (1, _encode_message((1 if isinstance(size, int) else 2, size)))
            for size in shape
        ]
    )
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, ELEMENT_TYPES[element_type]), (2, shape_proto)))
            ),
        ),
    )


def _encode_message(*fields: tuple) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        is_varint = isinstance(value, int)
        return encode_varint(field_number << 3 | 2 * (not is_varint)) + (
            encode_varint(value) if is_varint else encode_varint(len(value)) + value
        )

    return b"".join(
        encode_field(field_number, value.encode() if isinstance(value, str) else value)
        for field_number, value in fields
    )
