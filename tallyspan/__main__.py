from tallyspan.cli import main

main()
