"""Run a corpus operator on an input folder: ``python -m wardmetrics.llm --help``."""

from wardmetrics.catalog import get_module_commands
from wardmetrics.cli import main
from wardmetrics.llm import queries, url_lists, vector_store

if __name__ == "__main__":
    main(
        commands=get_module_commands(queries)
        | get_module_commands(url_lists)
        | get_module_commands(vector_store)
    )
