"""Export the raw tables to their original source file formats."""

import shutil
from pathlib import Path

import pandas as pd

from ratingsflow.sources.tables import table_path


def write_raw_files(tables_dir: str, target_dir: Path) -> str:
    def read_sorted_table(name):
        table = pd.read_parquet(table_path(tables_dir, name))
        return table.sort_values(table.columns[0])

    target_dir.mkdir(exist_ok=True)
    (target_dir / "titles.csv").write_bytes(
        b"".join(line + b"\n" for line in read_sorted_table("title_lines").line_bytes)
    )
    (target_dir / "details.csv").write_bytes(
        "".join(
            text + "\n" for text in read_sorted_table("detail_records").record_text
        ).encode()
    )
    for name, lines in read_sorted_table("rating_log").groupby("file_name"):
        (target_dir / name).write_bytes(
            "".join(text + "\n" for text in lines.line_text).encode()
        )
    shutil.copyfile(
        table_path(tables_dir, "genre_replies"), target_dir / "genre_replies.parquet"
    )
    return str(target_dir)
