from ledgerloom.cli import main

main()
