"""Finding road users in small grey camera images with a stored detector.

The detector is a table of a few thousand whole numbers (``name``, ``shape``,
``data``): a layer over squares of 4 x 4 pixels, and a head that looks at
6 x 9 neighbouring squares and gives a score for each class. It has a fixed
size, so it is read once and sent to every task; images are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.operators.frames import GREY_HEADER, is_grey_image

WIDTH, HEIGHT, CELL = 160, 96, 4
#: Boxes that overlap by more than this share of their union are one object.
OVERLAP = 0.45
BOX_SCHEMA = "image_id long, box_no int, class_id int, confidence float, bbox struct<x1:float,y1:float,x2:float,y2:float>"
SHAPES = {"conv/kernel": 3, "conv/bias": 1, "head/kernel": 4, "head/bias": 1, "head/scale": 1, "head/boxes": 2}


def load_detector(weights: DataFrame) -> dict[str, np.ndarray]:
    """The detector's tensors; a missing one, or one of another rank, raises an error."""
    found = {r["name"]: np.array(r["data"], np.float64).reshape(r["shape"]) for r in weights.where(F.col("name").isin(*SHAPES)).collect()}
    wrong = [n for n, rank in SHAPES.items() if n not in found or found[n].ndim != rank]
    if wrong:
        raise ValueError(f"the detector lacks {', '.join(wrong)}")
    return found


def class_scores(pixels: np.ndarray, net: dict[str, np.ndarray]) -> np.ndarray:
    """Scores (image, row, column, class) of images (image, 96, 160); a score of 0 is a confidence of one half."""
    kernel = net["conv/kernel"]
    cells = pixels.reshape(len(pixels), HEIGHT // CELL, CELL, WIDTH // CELL, CELL).transpose(0, 1, 3, 2, 4)
    cells = np.maximum(0, cells.reshape(*cells.shape[:3], -1) @ kernel.reshape(-1, kernel.shape[2]) + net["conv/bias"])
    high, wide = net["head/kernel"].shape[:2]
    rows, columns = cells.shape[1] - high + 1, cells.shape[2] - wide + 1
    total = net["head/bias"] + sum(cells[:, i:i + rows, j:j + columns] @ net["head/kernel"][i, j] for i in range(high) for j in range(wide))
    return total / net["head/scale"]


def boxes_of(scores: np.ndarray, net: dict[str, np.ndarray], least: float) -> list[tuple[int, float, tuple[float, float, float, float]]]:
    """One image's boxes, surest first: class id, confidence and corners. Of boxes over one object the surest stays."""
    found: list[tuple[int, float, tuple[float, float, float, float]]] = []
    sure = 1 / (1 + np.exp(-np.clip(scores, -700, 700)))
    places = np.argwhere(sure >= least)
    for row, column, k in sorted(places.tolist(), key=lambda p: -scores[tuple(p)]):
        class_id, width, height = net["head/boxes"][k]
        # An object begins somewhere in the second square of what the head sees.
        x, y = (CELL * (at + 1) + (CELL - 1) / 2 for at in (column, row))
        box = (x, y, min(x + width, WIDTH), min(y + height, HEIGHT))
        if all(_overlap(box, other) <= OVERLAP for _, _, other in found):
            found.append((int(class_id), float(sure[row, column, k]), box))
    return found


def _overlap(a: tuple[float, ...], b: tuple[float, ...]) -> float:
    both = max(0.0, min(a[2], b[2]) - max(a[0], b[0])) * max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both)


def detect(images: DataFrame, weights: DataFrame, least: float = 0.5) -> DataFrame:
    """The boxes in each distinct whole image, numbered from 0, the surest first.

    Null and broken images have none. Corners are pixels, right to about two.
    """
    ship_by_value()
    net = load_detector(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                pixels = np.stack([np.frombuffer(i.as_py(), np.uint8, offset=len(GREY_HEADER)) for i in part.column(1)])
                rows = [(image, no, *box[:2], dict(zip(("x1", "y1", "x2", "y2"), box[2], strict=True)))
                        for image, scores in zip(part.column(0).to_pylist(), class_scores(pixels.reshape(-1, HEIGHT, WIDTH).astype(float), net), strict=True)
                        for no, box in enumerate(boxes_of(scores, net, least))]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    corner = pa.struct([(c, pa.float32()) for c in ("x1", "y1", "x2", "y2")])
    schema = pa.schema([("image_id", pa.int64()), ("box_no", pa.int32()), ("class_id", pa.int32()), ("confidence", pa.float32()), ("bbox", corner)])
    whole = images.where(is_grey_image()).select(F.col("image_id").cast("long"), "image").dropDuplicates(["image_id"])
    return whole.mapInArrow(run, BOX_SCHEMA)
