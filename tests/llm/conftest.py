import pytest

from shelfwatch.llm.chunks import PieceModel


@pytest.fixture
def in_small_steps(settings):
    """Simulate a large corpus by using small Arrow batches and disabling automatic broadcast joins."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()
