from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text
from wardwatch.cli.main import discover_jobs, main
from wardwatch.llm import commands, queries


def test_commands_chain_end_to_end(spark, tmp_path):
    texts = [generate_text(1), generate_text(2), generate_text(2), generate_text(3)]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/0")
    create_df(spark, [(0, texts[3])], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )
    extra_args = {
        "drop-contaminated": [f"{tmp_path}/benchmark"],
        "count-tokens": [queries.WORD_TOKENIZER],
    }
    extra_args |= dict.fromkeys(("encode", "decode"), [queries.BYTE_RANKS])
    jobs = discover_jobs(commands)
    for step, name in enumerate(jobs):
        if name == "shard":
            decoded_df = spark.read.parquet(f"{tmp_path}/{step}")
            decoded_df.withColumn(
                "text", decoded_df.decoded.cast("string")
            ).write.parquet(input_path := f"{tmp_path}/texts")
        else:
            input_path = f"{tmp_path}/{step}"
        main(
            [name, input_path, *extra_args.get(name, []), f"{tmp_path}/{step + 1}"],
            jobs,
        )
    result_df = spark.read.parquet(f"{tmp_path}/{len(jobs)}")
    assert collect_sorted_rows(result_df, "doc_id", "text", "lang_pred", "shard") == [
        (0, texts[0], "en", 0),
        (1, texts[1], "en", 0),
    ]
