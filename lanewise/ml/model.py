"""A fitted traffic-condition model: preprocessing, classifier and label decoding in one pipeline."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.readings import has
from lanewise.schema import PREDICTED


class ConditionModel:
    """A model for batch and streaming scoring, saved as a standard Spark ML ``PipelineModel``."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def load(cls, path: str) -> "ConditionModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.pipeline.write().overwrite().save(path)

    @property
    def labels(self) -> list[str]:
        """The training labels in prediction index order, which is by descending frequency."""
        return self.pipeline.stages[-1].getLabels()

    def score(self, df: DataFrame, with_probability: bool = False) -> DataFrame:
        """Add ``predicted_condition``, its index ``prediction`` and, optionally, its ``probability``.

        These are null for rows missing an input that the model does not impute, such as the hour.
        """
        assembler = next(
            s for s in self.pipeline.stages if isinstance(s, VectorAssembler)
        )
        is_scorable = has(
            *(name for name in assembler.getInputCols() if name in df.columns)
        )
        output_columns = {
            PREDICTED: F.col(PREDICTED),
            "prediction": F.col("prediction"),
        }
        if with_probability:
            output_columns["probability"] = F.array_max(vector_to_array("probability"))
        return self.pipeline.transform(df).select(
            *df.columns,
            *(
                F.when(is_scorable, value).alias(name)
                for name, value in output_columns.items()
            )
        )
