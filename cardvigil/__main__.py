from cardvigil.cli import main

main()
