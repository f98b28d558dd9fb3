from tallyspan.llm.cli import main

main()
