"""Helper for simulating a write job that was killed before it could commit."""

from pathlib import Path


def simulate_uncommitted_write(output_dir: Path) -> None:
    """Move part files back into a ``_temporary`` task directory and delete ``_SUCCESS``."""
    task_dir = output_dir / "_temporary" / "0" / "task_202401010000000000_0001_m_000000"
    task_dir.mkdir(parents=True)
    for part_file in output_dir.glob("part-*"):
        part_file.rename(task_dir / part_file.name)
    (output_dir / "_SUCCESS").unlink()
