"""Formats conversations for training, with a loss mask over what the assistant says.

A turn is rendered as `[INST]role[/INST]text</s>`, and a conversation as its turns in order. Each
control string inside a role or text gets a backslash after its first character, and one more if
it has some already, so the original can be read back. Whole conversations are encoded once, with
each token's span of characters. The control strings are tokens of their own, so no token reaches
across a turn's edge; binary search among the sorted token spans finds those of the assistant's
texts.

Null roles and texts count as empty. Rows of a conversation are ordered by turn, then role and
text; repeated rows stay. Rows without conv_id form one conversation.
"""

import re
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers, processors

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
CONTROLS = (OPEN, CLOSE, END)
ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
TURN = re.compile(rf"{re.escape(OPEN)}(.*?){re.escape(CLOSE)}(.*?){re.escape(END)}", re.S)
FORMATTED = pa.struct([("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("spans", pa.binary()), ("loss", pa.binary())])


def escape(text: str) -> str:
    return ESCAPE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """A conversation's formatted text, and the spans of the learned role's texts in it."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{OPEN}{escape(role or '')}{CLOSE}", escape(text or "")
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: role and text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span. Both lists are sorted."""
    mask = np.zeros(len(offsets), np.uint8)
    for start, end in spans:
        mask[bisect_left(offsets, start, key=lambda o: o[0]) : bisect_left(offsets, end, key=lambda o: o[0])] = 1
    return mask


def masked_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """All text under a mask, unescaped. Runs of masked tokens are whole texts; tokens that share a
    character give it once."""
    edges = np.flatnonzero(np.diff(np.r_[0, mask, 0]))
    return "".join(unescape(formatted[offsets[a, 0] : offsets[b - 1, 1]]) for a, b in edges.reshape(-1, 2).tolist())


@lru_cache(maxsize=2)
def load(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(c, normalized=False) for c in CONTROLS])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: conv_id, formatted (text), ids, spans (per token the first and
    the end character, packed 32-bit integers) and loss (per token one byte, 1 where learned).

    `turns`: conv_id, turn, role, text. A conversation is a unit of training, so it is gathered in
    one row."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = turns.sparkSession.sparkContext.broadcast(file.read())

    def formatted(conversations: pa.Array) -> pa.Array:
        encoder, out = load(spec.value), []
        for conversation in conversations.to_pylist():
            text, spans = render([(t["role"], t["text"]) for t in conversation])
            encoding = encoder.encode(text, add_special_tokens=False)
            out.append({"formatted": text, "ids": encoding.ids, "spans": np.array(encoding.offsets, "<i4").tobytes(), "loss": loss_mask(encoding.offsets, spans).tobytes()})
        return pa.array(out, FORMATTED)

    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    make = F.arrow_udf(formatted, "struct<formatted: string, ids: array<int>, spans: binary, loss: binary>").asNondeterministic()
    return gathered.select("conv_id", make("turns").alias("f")).select("conv_id", "f.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the learned text of formatted conversations: conv_id, turns (role, text),
    learned, formatted."""

    def back(texts: pa.Array, spans: pa.Array, loss: pa.Array) -> pa.Array:
        out = []
        for text, span, mask in zip(texts.to_pylist(), spans.to_pylist(), loss.to_pylist()):
            learned = masked_texts(text, np.frombuffer(span, "<i4").reshape(-1, 2), np.frombuffer(mask, np.uint8))
            out.append({"turns": [{"role": r, "text": t} for r, t in parse(text)], "learned": learned})
        return pa.array(out, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())]))

    make = F.arrow_udf(back, "struct<turns: array<struct<role: string, text: string>>, learned: string>").asNondeterministic()
    return formatted.select("conv_id", make("formatted", "spans", "loss").alias("b"), "formatted").select("conv_id", "b.*", "formatted")
