from aislewatch.cli import main

main()
