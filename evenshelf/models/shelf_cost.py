"""Linear regression of a shelf's indexing time on its book count and size in bytes."""

from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

_SCHEMA = "base double, per_book double, per_byte double"


@dataclass(frozen=True)
class ShelfCost:
    """Cost model: ``millis = base + per_book * n_books + per_byte * n_bytes``.

    The coefficients are None when there is no unique fit.
    """

    base: float | None = None
    per_book: float | None = None
    per_byte: float | None = None

    @classmethod
    def fit(cls, timings: DataFrame) -> "ShelfCost":
        """Fit by ordinary least squares on the successful attempts with known sizes.

        A single aggregation computes exact sums of products. Solving the normal equations in
        integer arithmetic detects a singular system exactly, and stays accurate even though book
        and byte counts are nearly collinear.
        """
        n_books, n_bytes, millis = (
            col(name).cast("decimal(19, 0)")
            for name in ("n_books", "n_bytes", "millis")
        )
        products = [
            n_books * n_books,
            n_books * n_bytes,
            n_bytes * n_bytes,
            n_books * millis,
            n_bytes * millis,
        ]
        valid_df = timings.dropna(subset=["n_books", "n_bytes"]).where(
            col("millis") >= 0
        )
        sums = valid_df.agg(
            count("*"), *map(F.sum, [n_books, n_bytes, millis, *products])
        ).first()
        n, x, z, y, xx, xz, zz, xy, zy = (int(value or 0) for value in sums)

        xx = n * xx - x * x
        xz = n * xz - x * z
        zz = n * zz - z * z
        xy, zy = n * xy - x * y, n * zy - z * y
        determinant = xx * zz - xz * xz
        if determinant == 0:
            return cls()
        per_book = Fraction(xy * zz - zy * xz, determinant)
        per_byte = Fraction(zy * xx - xy * xz, determinant)
        return cls(
            float((y - per_book * x - per_byte * z) / n),
            float(per_book),
            float(per_byte),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShelfCost":
        """Load saved coefficients from ``path``."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients to a new directory at ``path``."""
        values = (lit(value).cast("double") for value in astuple(self))
        coefficients_df = spark.range(0, 1, 1, 1).select(*values)
        coefficients_df.toDF("base", "per_book", "per_byte").write.parquet(path)

    def predicted_millis(self) -> Column:
        """Predict indexing time from a row's n_books and n_bytes. The result may be negative."""
        base, per_book, per_byte = (
            lit(value).cast("double") for value in astuple(self)
        )
        return base + per_book * col("n_books") + per_byte * col("n_bytes")

    def packing_weight(self) -> Column:
        """Return the predicted milliseconds, rounded up and at least 1, or 1 if there is no fit."""
        return greatest(ceil(self.predicted_millis()), lit(1))

    def layout_weight(self) -> Column | None:
        """Return the predicted time, at least 0, to weight an indexing run, or None with no fit."""
        return (
            None if self.base is None else greatest(self.predicted_millis(), lit(0.0))
        )
