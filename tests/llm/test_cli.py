from patentloom.llm.cli import main
from tests.llm.support import documents
from tests.support import rows


def test_writes_and_decodes_token_files(spark, tmp_path):
    def run_cli(command: str) -> int:
        return main(command.replace("@", str(tmp_path)).split())

    documents(spark, ["a", None]).write.parquet(str(tmp_path / "documents.parquet"))
    assert run_cli("token-file-index --data-dir @ --output-dir @/tokens") == 0
    assert run_cli("decode-token-files --input-dir @/tokens --save-to @/ids") == 0
    assert rows(spark.read.parquet(str(tmp_path / "ids"))) == [
        (0, 0, [64, 2]),
        (1, 2, [2]),
    ]
    assert run_cli("decode-token-files --input-dir @/absent") == 1
