"""Import configuration from YAML documents and export the active configuration to YAML."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from levybook import files
from levybook.configuration import (
    TABLES,
    Configuration,
    import_marker,
    get_latest_import_version,
    validate_unique_keys,
)
from levybook.presentation import Presentation
from levybook.runtime import collect_config_rows, run_concurrently
from levybook.sources import config_documents
from levybook.sources.tables import PRESENTATION_SCHEMAS, table_path


def import_yaml(spark: SparkSession, yaml_folder: str, config_folder: str) -> None:
    """Replace the whole configuration in ``config_folder`` from YAML. Invalid documents raise and change nothing.

    The tables are written to a new folder, which a versioned marker file then activates. Earlier imports
    are retained, so a running job keeps the configuration it started with.
    """
    document = config_documents.read_yaml(spark, yaml_folder)
    tables = config_documents.to_tables(spark, document)
    validate_unique_keys(tables["offices"], tables["report_layout"], yaml_folder)
    Presentation.of_tables(
        *(
            tables[name].collect() if name in tables else []
            for name in PRESENTATION_SCHEMAS
        )
    )

    import_folder = f"imports/{uuid.uuid4().hex}"
    writers = {
        table_path(f"{config_folder}/{import_folder}", table): df.coalesce(1).write
        for table, df in tables.items()
    }
    run_concurrently(
        spark, *(partial(writer.parquet, path) for path, writer in writers.items())
    )
    files.create_text(
        spark,
        import_marker(
            config_folder, get_latest_import_version(spark, config_folder) + 1
        ),
        import_folder,
    )


def config_to_documents(config: Configuration) -> dict[str, dict]:
    """Convert the configuration to editable documents, keyed by file name."""
    return config_documents.to_documents(
        {
            name: collect_config_rows(config.table(name))
            for name in TABLES
            if config.has(name)
        }
    )


def export_yaml(config: Configuration, yaml_folder: str) -> None:
    """Write the configuration as YAML files that :func:`import_yaml` accepts."""
    config_documents.write_yaml(config.spark, config_to_documents(config), yaml_folder)
